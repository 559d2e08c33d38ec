-- Stored and incoming rows without a parent.
WITH findings (table_name, rule, column_name, violations) AS (
    SELECT 'shop_orders', 'foreign_key', 'customer_id', count(customer_id)
    FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
    UNION ALL
    SELECT 'shop_order_items', 'foreign_key', 'order_id', count(order_id)
    FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'shop_order_items', 'foreign_key', 'product_id', count(product_id)
    FROM shop_order_items ANTI JOIN shop_products USING (product_id)
    UNION ALL
    SELECT 'order_feed', 'foreign_key', 'customer_id', count(customer_id)
    FROM order_feed ANTI JOIN shop_customers USING (customer_id) ANTI JOIN customer_feed USING (customer_id)
    UNION ALL
    SELECT 'order_item_feed', 'foreign_key', 'order_id', count(order_id)
    FROM order_item_feed ANTI JOIN shop_orders USING (order_id) ANTI JOIN order_feed USING (order_id)
    UNION ALL
    SELECT 'order_item_feed', 'foreign_key', 'product_id', count(product_id)
    FROM order_item_feed ANTI JOIN shop_products USING (product_id) ANTI JOIN product_feed USING (product_id)
)
FROM findings
