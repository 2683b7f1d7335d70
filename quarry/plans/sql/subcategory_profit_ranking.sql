-- with: retail
g AS (
  SELECT p.category, p.sub_category, sum(i.sales::DECIMAL(18, 4)) AS rev, sum(i.profit::DECIMAL(18, 4)) AS prof
  FROM items i JOIN products p USING (product_id) GROUP BY 1, 2)
SELECT category, sub_category, round(rev, 0)::DOUBLE AS revenue, round(prof, 0)::DOUBLE AS profit,
       round((100 * prof / nullif(rev, 0))::DOUBLE, 1) AS margin_pct,
       (rank() OVER (ORDER BY rev DESC))::INTEGER AS revenue_rank
FROM g ORDER BY profit DESC, category NULLS FIRST, sub_category NULLS FIRST LIMIT 10
