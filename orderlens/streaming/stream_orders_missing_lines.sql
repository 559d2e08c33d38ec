-- New orders without a line in their first hour.
WITH valid_orders AS (
    SELECT * REPLACE (try_cast(order_date AS DATE) AS order_date) FROM order_feed
    WHERE COLUMNS(*) IS NOT NULL AND strftime(try_cast(order_date AS DATE), '%Y-%m-%d') = order_date
      AND order_date LIKE '____-__-__' AND order_date >= '0001' AND status IN ('completed', 'cancelled', 'returned')
),
valid_order_items AS (
    FROM order_item_feed
    WHERE COLUMNS(*) IS NOT NULL
),
placed AS (
    SELECT order_id, min(changed_at) AS placed_at FROM valid_orders ANTI JOIN shop_orders USING (order_id) GROUP BY 1
),
filled AS (
    SELECT order_id, min(changed_at) AS first_line_at FROM valid_order_items GROUP BY 1
)
FROM placed LEFT JOIN filled USING (order_id)
WHERE first_line_at IS NULL OR epoch_us(first_line_at) - epoch_us(placed_at) > 3600e6
