-- with: housing
SELECT district, target, min(period) AS first_period, max(period) AS last_period, count(*)::BIGINT AS months_present,
       (date_diff('month', min(period), max(period)) + 1)::INTEGER AS months_spanned,
       (date_diff('month', min(period), max(period)) + 1 - count(*))::BIGINT AS missing_months
FROM panel GROUP BY 1, 2
