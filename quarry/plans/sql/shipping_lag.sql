-- with: retail
SELECT ship_mode, region, round(avg(date_diff('day', order_date, ship_date)), 1) AS avg_ship_days,
       count(*)::BIGINT AS orders
FROM orders GROUP BY 1, 2 ORDER BY ship_mode NULLS FIRST, region NULLS FIRST
