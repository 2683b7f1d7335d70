-- with: retail
priced AS (
  SELECT p.sub_category, i.sales, i.profit,
         CASE WHEN i.discount > 0.15 AND i.discount < 1 AND i.sales IS NOT NULL AND i.profit IS NOT NULL
              THEN i.sales * 0.85 / (1 - i.discount) - i.sales END AS gain
  FROM items i LEFT JOIN products p USING (product_id))
SELECT sub_category, count(*) AS line_items, count(gain) AS repriced_lines,
       coalesce(sum(sales), 0) AS sales, coalesce(sum(profit), 0) AS profit,
       coalesce(sum(sales), 0) + coalesce(sum(gain), 0) AS capped_sales,
       coalesce(sum(profit), 0) + coalesce(sum(gain), 0) AS capped_profit
FROM priced GROUP BY sub_category
