-- with: housing
k AS (SELECT *, row_number() OVER (PARTITION BY district, target ORDER BY period DESC) AS k FROM smooth)
SELECT district, target, greatest(avg(y) FILTER (WHERE k <= 12), 0.5 * avg(y), 1.0) AS scale FROM k GROUP BY 1, 2
