-- with: retail
g AS (
  SELECT o.region, c.customer_name, sum(i.sales::DECIMAL(18, 4)) AS rev
  FROM items i JOIN orders o USING (order_id) JOIN customers c USING (customer_id) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY rev DESC, customer_name NULLS FIRST) AS rn FROM g)
SELECT region, rn::INTEGER AS rn, customer_name, round(rev, 0)::DOUBLE AS revenue FROM r WHERE rn <= 5
ORDER BY region NULLS FIRST, rn
