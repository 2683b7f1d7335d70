-- with: retail
m AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS mi FROM orders),
c AS (SELECT customer_id, min(mi) AS ci FROM m GROUP BY 1),
a AS (SELECT m.customer_id, printf('%04d', c.ci // 12) AS cohort_year, m.mi - c.ci AS ms FROM m JOIN c USING (customer_id))
SELECT cohort_year,
       count(DISTINCT customer_id) FILTER (WHERE ms = 0)::BIGINT AS new_customers,
       round(100.0 * count(DISTINCT customer_id) FILTER (WHERE ms BETWEEN 1 AND 12)
             / count(DISTINCT customer_id) FILTER (WHERE ms = 0), 1) AS retained_12m_pct
FROM a GROUP BY 1 ORDER BY 1
