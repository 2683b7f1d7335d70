-- with: incidents
g AS (SELECT description, count(*)::BIGINT AS incidents, sum(min_delay)::BIGINT AS total_min
      FROM incidents WHERE description IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY total_min DESC, description))::INTEGER AS rank, description, incidents, total_min
FROM g ORDER BY rank LIMIT 10
