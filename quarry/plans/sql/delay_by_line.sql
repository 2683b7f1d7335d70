-- with: incidents
SELECT line, count(*)::BIGINT AS incidents, sum(min_delay)::BIGINT AS total_min, avg(min_delay) AS avg_min,
       sum(min_delay) / 60.0 AS total_hours
FROM incidents GROUP BY 1 ORDER BY total_min DESC, line
