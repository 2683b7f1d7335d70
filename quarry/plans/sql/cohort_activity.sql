-- with: retail
m AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS mi FROM orders),
c AS (SELECT customer_id, min(mi) AS ci FROM m GROUP BY 1)
SELECT m.customer_id, printf('%04d-%02d', c.ci // 12, c.ci % 12 + 1) AS cohort, (m.mi - c.ci)::INTEGER AS months_since
FROM m JOIN c USING (customer_id)
