-- with: dashboard
SELECT segment, round_even(sum(sales::DECIMAL(18, 4)), 0)::DOUBLE AS sales
FROM dash WHERE segment IS NOT NULL GROUP BY 1 ORDER BY 1
