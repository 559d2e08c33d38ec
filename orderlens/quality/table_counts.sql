-- Rows per stored table.
SELECT 'customers' AS table_name, count(*) AS row_count FROM shop_customers
UNION ALL
SELECT 'products' AS table_name, count(*) AS row_count FROM shop_products
UNION ALL
SELECT 'orders' AS table_name, count(*) AS row_count FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS row_count FROM shop_order_items
