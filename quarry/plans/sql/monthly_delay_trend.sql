-- with: incidents
m AS (SELECT date_trunc('month', event_date)::DATE AS month, count(*) AS n, sum(min_delay) AS t
      FROM incidents WHERE event_date IS NOT NULL GROUP BY 1),
spine AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM m)
SELECT s.month, coalesce(n, 0)::BIGINT AS incidents, coalesce(t, 0)::BIGINT AS total_min,
       coalesce(t, 0) / 60.0 AS total_hours
FROM spine s LEFT JOIN m USING (month) ORDER BY 1
