-- with: retail
dated AS (SELECT * REPLACE (od AS order_date, sd AS ship_date) FROM valid),
customers_seen AS (SELECT customer_id AS id, unnest([{'c': 'customer_name', 'v': customer_name::VARCHAR}, {'c': 'segment', 'v': segment::VARCHAR}]) AS x FROM dated),
customers_kept AS (SELECT customer_id AS id, unnest([{'c': 'customer_name', 'v': customer_name::VARCHAR}, {'c': 'segment', 'v': segment::VARCHAR}]) AS x FROM customers),
products_seen AS (SELECT product_id AS id, unnest([{'c': 'product_name', 'v': product_name::VARCHAR}, {'c': 'category', 'v': category::VARCHAR}, {'c': 'sub_category', 'v': sub_category::VARCHAR}]) AS x FROM dated),
products_kept AS (SELECT product_id AS id, unnest([{'c': 'product_name', 'v': product_name::VARCHAR}, {'c': 'category', 'v': category::VARCHAR}, {'c': 'sub_category', 'v': sub_category::VARCHAR}]) AS x FROM products),
orders_seen AS (SELECT order_id AS id, unnest([{'c': 'order_date', 'v': order_date::VARCHAR}, {'c': 'ship_date', 'v': ship_date::VARCHAR}, {'c': 'ship_mode', 'v': ship_mode::VARCHAR}, {'c': 'customer_id', 'v': customer_id::VARCHAR}, {'c': 'city', 'v': city::VARCHAR}, {'c': 'state', 'v': state::VARCHAR}, {'c': 'region', 'v': region::VARCHAR}, {'c': 'postal_code', 'v': postal_code::VARCHAR}]) AS x FROM dated),
orders_kept AS (SELECT order_id AS id, unnest([{'c': 'order_date', 'v': order_date::VARCHAR}, {'c': 'ship_date', 'v': ship_date::VARCHAR}, {'c': 'ship_mode', 'v': ship_mode::VARCHAR}, {'c': 'customer_id', 'v': customer_id::VARCHAR}, {'c': 'city', 'v': city::VARCHAR}, {'c': 'state', 'v': state::VARCHAR}, {'c': 'region', 'v': region::VARCHAR}, {'c': 'postal_code', 'v': postal_code::VARCHAR}]) AS x FROM orders)
SELECT 'customers' AS table_name, id, s.x.c AS column_name, any_value(k.x.v) AS kept_value, s.x.v AS other_value, count(*) AS line_items
FROM customers_seen s JOIN customers_kept k USING (id) WHERE s.x.c = k.x.c AND s.x.v IS NOT NULL AND s.x.v IS DISTINCT FROM k.x.v GROUP BY ALL
UNION ALL
SELECT 'products' AS table_name, id, s.x.c AS column_name, any_value(k.x.v) AS kept_value, s.x.v AS other_value, count(*) AS line_items
FROM products_seen s JOIN products_kept k USING (id) WHERE s.x.c = k.x.c AND s.x.v IS NOT NULL AND s.x.v IS DISTINCT FROM k.x.v GROUP BY ALL
UNION ALL
SELECT 'orders' AS table_name, id, s.x.c AS column_name, any_value(k.x.v) AS kept_value, s.x.v AS other_value, count(*) AS line_items
FROM orders_seen s JOIN orders_kept k USING (id) WHERE s.x.c = k.x.c AND s.x.v IS NOT NULL AND s.x.v IS DISTINCT FROM k.x.v GROUP BY ALL
