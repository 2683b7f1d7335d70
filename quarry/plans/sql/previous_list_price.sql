-- with: retail
lines_ AS (SELECT i.row_id, i.product_id, o.order_date,
                  CASE WHEN sales > 0 AND quantity > 0 AND 1 - discount > 0 THEN sales / (quantity * (1 - discount)) END AS list_price
           FROM items i JOIN orders o USING (order_id)),
found AS (SELECT a.*, b.order_date AS previous_date, b.list_price AS previous_price
          FROM lines_ a LEFT JOIN lines_ b ON a.product_id = b.product_id AND b.order_date < a.order_date AND b.list_price IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY a.row_id ORDER BY b.order_date DESC NULLS LAST, b.row_id DESC) = 1)
SELECT row_id, product_id, order_date, list_price, previous_date, previous_price FROM found
