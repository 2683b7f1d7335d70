-- with: incidents
lagged AS (
  SELECT k.line_code AS line,
         CASE WHEN regexp_full_match(k.date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(k.date, '%Y-%m-%d')::DATE
              WHEN regexp_full_match(k.date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(k.date, '%m/%d/%Y')::DATE END AS event_date,
         l.logged_at
  FROM (SELECT DISTINCT log_id, date, time, day, station, code, min_delay, line, logged_at FROM delay_log) l
  JOIN kept k ON k.log_id = l.log_id AND k.line IS NOT DISTINCT FROM l.line AND k.date IS NOT DISTINCT FROM l.date
  WHERE k.line_code IN ('YU', 'BD', 'SHP', 'SRT') AND k.min_delay > 0),
d AS (SELECT line, event_date, date_diff('day', event_date, logged_at::DATE) AS lag FROM lagged WHERE event_date IS NOT NULL)
SELECT line, date_trunc('month', event_date)::DATE AS month, count(*)::BIGINT AS incidents, avg(lag) AS avg_lag_days,
       median(lag)::DOUBLE AS median_lag_days, avg(CASE WHEN lag > 2 THEN 1.0 ELSE 0.0 END) AS late_share
FROM d GROUP BY 1, 2 ORDER BY 1, 2
