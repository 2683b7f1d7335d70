-- with: dashboard
SELECT month, round_even(sum(sales::DECIMAL(18, 4)), 0)::DOUBLE AS sales,
       round_even(sum(profit::DECIMAL(18, 4)), 0)::DOUBLE AS profit, count(DISTINCT order_id)::BIGINT AS orders
FROM dash GROUP BY 1 ORDER BY 1
