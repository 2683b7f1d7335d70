-- with: incidents
g AS (SELECT station_clean, count(*)::BIGINT AS incidents, sum(min_delay)::BIGINT AS total_min
      FROM incidents WHERE station_clean IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY total_min DESC, station_clean))::INTEGER AS rank, station_clean, incidents, total_min
FROM g ORDER BY rank LIMIT 10
