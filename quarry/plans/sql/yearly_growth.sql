-- with: retail
y AS (
  SELECT strftime(o.order_date, '%Y') AS year,
         round(sum(i.sales::DECIMAL(18, 4)), 0)::DOUBLE AS revenue,
         round(sum(i.profit::DECIMAL(18, 4)), 0)::DOUBLE AS profit,
         count(DISTINCT i.order_id)::BIGINT AS orders
  FROM items i JOIN orders o USING (order_id) GROUP BY 1)
SELECT year, revenue, profit, orders,
       round(100 * (revenue - lag(revenue) OVER (ORDER BY year)) / nullif(lag(revenue) OVER (ORDER BY year), 0), 1)
         AS yoy_revenue_pct
FROM y ORDER BY year
