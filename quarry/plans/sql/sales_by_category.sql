-- with: dashboard
SELECT category, round_even(sum(sales::DECIMAL(18, 4)), 0)::DOUBLE AS sales,
       round_even(sum(profit::DECIMAL(18, 4)), 0)::DOUBLE AS profit
FROM dash WHERE category IS NOT NULL GROUP BY 1 ORDER BY 1
