-- All constraint checks of the stored tables.
WITH findings (table_name, rule, column_name, violations) AS (
    SELECT 'shop_customers', 'primary_key', 'customer_id', count(*) - count(DISTINCT customer_id)
    FROM shop_customers
    UNION ALL
    SELECT 'shop_customers', 'not_null', name, value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(['customer_name', 'city', 'state', 'signup_date']))
                   FROM shop_customers) ON COLUMNS(*))
    UNION ALL
    SELECT 'shop_products', 'primary_key', 'product_id', count(*) - count(DISTINCT product_id)
    FROM shop_products
    UNION ALL
    SELECT 'shop_products', 'not_null', name, value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(['product_name', 'category', 'unit_price']))
                   FROM shop_products) ON COLUMNS(*))
    UNION ALL
    SELECT 'shop_orders', 'primary_key', 'order_id', count(*) - count(DISTINCT order_id)
    FROM shop_orders
    UNION ALL
    SELECT 'shop_orders', 'not_null', name, value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(['customer_id', 'order_date', 'status']))
                   FROM shop_orders) ON COLUMNS(*))
    UNION ALL
    SELECT 'shop_order_items', 'primary_key', 'order_item_id', count(*) - count(DISTINCT order_item_id)
    FROM shop_order_items
    UNION ALL
    SELECT 'shop_order_items', 'not_null', name, value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(['order_id', 'product_id', 'quantity', 'unit_price']))
                   FROM shop_order_items) ON COLUMNS(*))
    UNION ALL
    SELECT 'shop_orders', 'status_domain', 'status', count(*)
    FROM shop_orders WHERE status NOT IN ('completed', 'cancelled', 'returned')
    UNION ALL
    SELECT 'shop_orders', 'foreign_key', 'customer_id', count(customer_id)
    FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
    UNION ALL
    SELECT 'shop_order_items', 'foreign_key', 'order_id', count(order_id)
    FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'shop_order_items', 'foreign_key', 'product_id', count(product_id)
    FROM shop_order_items ANTI JOIN shop_products USING (product_id)
)
FROM findings
