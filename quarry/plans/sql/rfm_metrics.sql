-- with: retail
SELECT o.customer_id, date_diff('day', max(o.order_date), (SELECT max(order_date) FROM orders))::INTEGER AS recency_days,
       count(DISTINCT o.order_id)::BIGINT AS frequency, round(sum(i.sales::DECIMAL(18, 4)), 0)::DOUBLE AS monetary
FROM orders o JOIN items i USING (order_id) GROUP BY 1
