-- with: housing
SELECT * FROM smooth
