-- with: dashboard
m AS (
  SELECT month, round_even(sum(sales::DECIMAL(18, 4)), 0)::DOUBLE AS sales,
         round_even(sum(profit::DECIMAL(18, 4)), 0)::DOUBLE AS profit, count(DISTINCT order_id) AS orders
  FROM dash GROUP BY 1)
SELECT sum(sales) AS total_revenue, sum(profit) AS total_profit, sum(profit) / nullif(sum(sales), 0) AS profit_margin,
       sum(orders)::BIGINT AS total_orders, sum(sales) / nullif(sum(orders), 0) AS avg_order_value,
       max(sales) AS best_month_revenue
FROM m
