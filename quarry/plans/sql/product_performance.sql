-- with: dashboard
g AS (
  SELECT category, sub_category, round_even(sum(sales::DECIMAL(18, 4)), 0)::DOUBLE AS sales,
         round_even(sum(profit::DECIMAL(18, 4)), 0)::DOUBLE AS profit, sum(quantity)::BIGINT AS quantity
  FROM dash WHERE category IS NOT NULL AND sub_category IS NOT NULL GROUP BY 1, 2)
SELECT category, sub_category, sales, profit, quantity, profit / nullif(sales, 0) AS margin
FROM g ORDER BY sales DESC, category, sub_category
