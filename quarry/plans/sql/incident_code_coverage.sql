-- with: incidents
SELECT i.code, count(*)::BIGINT AS incidents, sum(i.min_delay)::BIGINT AS total_min
FROM incidents i WHERE i.code IS NULL OR i.code NOT IN (SELECT code FROM lookup)
GROUP BY 1 ORDER BY total_min DESC, code NULLS FIRST
