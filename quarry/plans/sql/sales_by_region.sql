-- with: dashboard
g AS (
  SELECT region, round_even(sum(sales::DECIMAL(18, 4)), 0)::DOUBLE AS sales,
         round_even(sum(profit::DECIMAL(18, 4)), 0)::DOUBLE AS profit
  FROM dash WHERE region IS NOT NULL GROUP BY 1)
SELECT region, sales, profit, profit / nullif(sales, 0) AS margin FROM g ORDER BY 1
