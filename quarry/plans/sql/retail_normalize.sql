-- with: retail
SELECT 'customers' AS table_name, count(*)::BIGINT AS row_count FROM customers
UNION ALL SELECT 'products', count(*)::BIGINT FROM products
UNION ALL SELECT 'orders', count(*)::BIGINT FROM orders
UNION ALL SELECT 'order_items', count(*)::BIGINT FROM items
UNION ALL SELECT 'rejected', count(DISTINCT row_id)::BIGINT FROM parsed WHERE od IS NULL OR sd IS NULL
