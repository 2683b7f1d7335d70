-- with: retail
baskets AS (SELECT DISTINCT order_id, product_id FROM items),
held AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, ha.n AS orders_a, hb.n AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM items) / (ha.n * hb.n) AS lift
FROM pairs JOIN held ha ON ha.product_id = product_a JOIN held hb ON hb.product_id = product_b
