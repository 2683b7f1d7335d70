-- with: retail
o AS (SELECT order_id, min(row_id) AS first_row, arg_min(od, row_id) AS order_date, sum(sales::DECIMAL(18, 4)) AS s
      FROM valid GROUP BY 1),
w AS (SELECT *, max(order_date) OVER (ORDER BY first_row ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM o),
d AS (SELECT *, greatest(coalesce(date_diff('day', order_date, seen), 0), 0) AS days FROM w),
b AS (SELECT *, CASE WHEN days = 0 THEN 'on time' WHEN days <= 30 THEN '1-30 days' WHEN days <= 90 THEN '31-90 days'
                     WHEN days <= 365 THEN '91-365 days' ELSE 'over a year' END AS lateness FROM d)
SELECT lateness, count(*)::BIGINT AS orders, sum(s)::DOUBLE AS sales, max(days)::INTEGER AS max_days_late
FROM b GROUP BY 1 ORDER BY min(days)
