-- with: retail
rfm AS (
  SELECT o.customer_id, date_diff('day', max(o.order_date), (SELECT max(order_date) FROM orders))::INTEGER AS recency_days,
         count(DISTINCT o.order_id)::BIGINT AS frequency, round(sum(i.sales::DECIMAL(18, 4)), 0)::DOUBLE AS monetary
  FROM orders o JOIN items i USING (order_id) GROUP BY 1),
lost AS (SELECT customer_id FROM rfm
         QUALIFY ntile(5) OVER (ORDER BY recency_days DESC, customer_id) <= 2 AND ntile(5) OVER (ORDER BY frequency, customer_id) >= 4),
bought AS (SELECT o.customer_id, o.order_date, i.order_id, i.sales, i.profit, p.sub_category
           FROM lost JOIN orders o USING (customer_id) JOIN items i USING (order_id) JOIN products p USING (product_id)),
top AS (SELECT customer_id, sub_category FROM bought WHERE sub_category IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY coalesce(sum(sales::DECIMAL(18, 4)), 0) DESC, sub_category) = 1)
SELECT b.customer_id, c.customer_name, max(b.order_date) AS last_order_date, count(DISTINCT b.order_id) AS orders,
       coalesce(sum(b.sales), 0) AS sales, coalesce(sum(b.profit), 0) AS profit, t.sub_category AS top_sub_category
FROM bought b JOIN customers c USING (customer_id) LEFT JOIN top t USING (customer_id) GROUP BY ALL
