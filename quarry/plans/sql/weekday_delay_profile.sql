-- with: incidents
days AS (SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'),
                               (6, 'Saturday'), (7, 'Sunday')) t(day_order, day)),
d AS (SELECT day, sum(min_delay)::BIGINT AS total_min FROM incidents GROUP BY 1)
SELECT day_order::INTEGER AS day_order, day, total_min FROM days LEFT JOIN d USING (day) ORDER BY 1
