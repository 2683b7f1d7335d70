-- with: housing
SELECT district, target, avg(CASE WHEN completions = 0 THEN 1.0 ELSE 0.0 END) AS zero_share,
       avg(CASE WHEN completions = 0 THEN 1.0 ELSE 0.0 END) >= 0.30 AS intermittent
FROM panel GROUP BY 1, 2
