-- with: incidents
h AS (SELECT hour, count(*) AS n, sum(min_delay) AS t FROM incidents WHERE hour IS NOT NULL GROUP BY 1)
SELECT r.range::INTEGER AS hour, coalesce(n, 0)::BIGINT AS incidents, coalesce(t, 0)::BIGINT AS total_min
FROM range(24) r LEFT JOIN h ON h.hour = r.range ORDER BY 1
