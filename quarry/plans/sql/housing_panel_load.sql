-- with: housing
SELECT district, period, target, completions, under_construction FROM panel
