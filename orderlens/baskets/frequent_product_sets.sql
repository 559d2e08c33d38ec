-- Frequent product sets, grown one product at a time.
WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_id
    FROM shop_order_items JOIN shop_orders USING (order_id) WHERE status = 'completed'
),
total AS (
    SELECT count(DISTINCT order_id) AS baskets, greatest(5, baskets / 2000) AS needed FROM members
),
occurrences AS (
    SELECT order_id, [product_id] AS product_ids FROM members
    QUALIFY count(*) OVER (PARTITION BY product_id) >= (SELECT needed FROM total)
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id) FROM occurrences JOIN members USING (order_id)
    WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= (SELECT needed FROM total)
)
SELECT product_ids, len(product_ids) AS set_size, count(*) AS baskets, count(*) / (SELECT baskets FROM total) AS support
FROM occurrences GROUP BY 1
