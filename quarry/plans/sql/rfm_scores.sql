-- with: retail
rfm AS (
  SELECT o.customer_id, date_diff('day', max(o.order_date), (SELECT max(order_date) FROM orders))::INTEGER AS recency_days,
         count(DISTINCT o.order_id)::BIGINT AS frequency, round(sum(i.sales::DECIMAL(18, 4)), 0)::DOUBLE AS monetary
  FROM orders o JOIN items i USING (order_id) GROUP BY 1)
SELECT customer_id, recency_days, frequency, monetary,
       ntile(5) OVER (ORDER BY recency_days DESC, customer_id)::INTEGER AS r,
       ntile(5) OVER (ORDER BY frequency, customer_id)::INTEGER AS f,
       ntile(5) OVER (ORDER BY monetary, customer_id)::INTEGER AS m
FROM rfm
