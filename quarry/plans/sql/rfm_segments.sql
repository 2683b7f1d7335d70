-- with: retail
rfm AS (
  SELECT o.customer_id, date_diff('day', max(o.order_date), (SELECT max(order_date) FROM orders))::INTEGER AS recency_days,
         count(DISTINCT o.order_id)::BIGINT AS frequency, round(sum(i.sales::DECIMAL(18, 4)), 0)::DOUBLE AS monetary
  FROM orders o JOIN items i USING (order_id) GROUP BY 1),
s AS (
  SELECT *, ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS r,
         ntile(5) OVER (ORDER BY frequency, customer_id) AS f FROM rfm),
seg AS (
  SELECT *, CASE WHEN r >= 4 AND f >= 4 THEN 'Champions' WHEN r >= 4 AND f <= 2 THEN 'New / Promising'
                 WHEN r <= 2 AND f >= 4 THEN 'At Risk (was loyal)' WHEN r <= 2 AND f <= 2 THEN 'Lost'
                 ELSE 'Regular' END AS segment FROM s)
SELECT segment, count(*)::BIGINT AS customers, round(avg(monetary), 0) AS avg_lifetime_sales,
       round(avg(recency_days), 0) AS avg_days_since_order
FROM seg GROUP BY 1 ORDER BY customers DESC, segment
