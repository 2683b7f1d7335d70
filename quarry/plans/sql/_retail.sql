lines AS (SELECT DISTINCT * FROM retail_extract),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(order_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(order_date, '%m/%d/%Y')::DATE
         WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS od,
    CASE WHEN regexp_full_match(ship_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(ship_date, '%m/%d/%Y')::DATE
         WHEN regexp_full_match(ship_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(ship_date, '%Y-%m-%d')::DATE END AS sd
  FROM lines),
valid AS (SELECT * FROM parsed WHERE od IS NOT NULL AND sd IS NOT NULL),
customers AS (SELECT customer_id, customer_name, segment FROM valid
              QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_id) = 1),
products AS (SELECT product_id, product_name, category, sub_category FROM valid
             QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_id) = 1),
orders AS (SELECT order_id, od AS order_date, sd AS ship_date, ship_mode, customer_id, city, state, region, postal_code
           FROM valid QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_id) = 1),
items AS (SELECT row_id, order_id, product_id, sales, quantity, discount, profit FROM valid)
