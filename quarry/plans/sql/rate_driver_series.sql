-- with: housing
pm AS (
  SELECT p.period, (SELECT r FROM clean c WHERE c.period = p.period AND c.r IS NOT NULL ORDER BY sheet_row LIMIT 1) AS r
  FROM (SELECT DISTINCT period FROM clean) p),
f AS (SELECT period, r, last_value(r IGNORE NULLS) OVER (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fr FROM pm)
SELECT period, coalesce(fr, first_value(r IGNORE NULLS) OVER (ORDER BY period ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS rate
FROM f ORDER BY period
