-- with: retail
g AS (
  SELECT p.sub_category, avg(i.discount) AS d, sum(i.profit::DECIMAL(18, 4)) AS prof, count(*)::BIGINT AS n
  FROM items i JOIN products p USING (product_id) GROUP BY 1)
SELECT sub_category, round(100 * d, 1) AS avg_discount_pct, round(prof, 0)::DOUBLE AS total_profit, n AS line_items
FROM g WHERE prof < 0 ORDER BY total_profit, sub_category
