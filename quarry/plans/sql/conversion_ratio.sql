-- with: housing
fw AS (
  SELECT district, target, uc, sum(y) OVER w AS s, count(y) OVER w AS n
  FROM smooth WINDOW w AS (PARTITION BY district, target ORDER BY period ROWS BETWEEN 1 FOLLOWING AND 18 FOLLOWING)),
r AS (SELECT district, target, s / uc AS ratio FROM fw WHERE n = 18 AND uc > 0),
series AS (SELECT DISTINCT district, target FROM smooth)
SELECT s.district, s.target, count(r.ratio)::BIGINT AS ratios, median(r.ratio) AS conversion_ratio
FROM series s LEFT JOIN r USING (district, target) GROUP BY 1, 2
