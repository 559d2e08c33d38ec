-- Monthly revenue from the latest versions in the feeds.
WITH valid_orders AS (
    SELECT * REPLACE (try_cast(order_date AS DATE) AS order_date) FROM order_feed
    WHERE COLUMNS(*) IS NOT NULL AND strftime(try_cast(order_date AS DATE), '%Y-%m-%d') = order_date
      AND order_date LIKE '____-__-__' AND order_date >= '0001' AND status IN ('completed', 'cancelled', 'returned')
),
latest_orders AS (
    SELECT * EXCLUDE (record_id, changed_at, received_at) FROM valid_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, record_id DESC) = 1
),
valid_order_items AS (
    FROM order_item_feed
    WHERE COLUMNS(*) IS NOT NULL
),
latest_order_items AS (
    SELECT * EXCLUDE (record_id, changed_at, received_at) FROM valid_order_items
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY changed_at DESC, record_id DESC) = 1
),
months AS (
    SELECT strftime(order_date, '%Y-%m') AS month, sum(quantity * unit_price)::DOUBLE AS revenue,
           count(DISTINCT order_id) AS orders
    FROM latest_orders JOIN latest_order_items USING (order_id) WHERE status = 'completed' GROUP BY 1
)
FROM months ORDER BY 1
