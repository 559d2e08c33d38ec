-- Feed rows with a null or repeated key.
WITH findings (table_name, rule, column_name, violations) AS (
    SELECT 'customer_feed', 'primary_key', 'customer_id', count(*) - count(DISTINCT customer_id)
    FROM customer_feed
    UNION ALL
    SELECT 'product_feed', 'primary_key', 'product_id', count(*) - count(DISTINCT product_id)
    FROM product_feed
    UNION ALL
    SELECT 'order_feed', 'primary_key', 'order_id', count(*) - count(DISTINCT order_id)
    FROM order_feed
    UNION ALL
    SELECT 'order_item_feed', 'primary_key', 'order_item_id', count(*) - count(DISTINCT order_item_id)
    FROM order_item_feed
)
FROM findings
