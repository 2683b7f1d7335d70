-- with: incidents
SELECT (SELECT count(DISTINCT log_id) FROM delay_log)::BIGINT AS records_raw,
       count(*)::BIGINT AS delay_incidents, coalesce(sum(min_delay), 0)::BIGINT AS total_delay_minutes,
       round_even(coalesce(sum(min_delay), 0) / 1440.0, 1) AS total_delay_days,
       round_even(avg(min_delay), 1) AS avg_delay_min, median(min_delay)::DOUBLE AS median_delay_min
FROM incidents
