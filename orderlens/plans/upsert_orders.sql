-- The orders after their feed is applied, each with its action.
WITH valid_orders AS (
    SELECT * REPLACE (try_cast(order_date AS DATE) AS order_date) FROM order_feed
    WHERE COLUMNS(*) IS NOT NULL AND strftime(try_cast(order_date AS DATE), '%Y-%m-%d') = order_date
      AND order_date LIKE '____-__-__' AND order_date >= '0001' AND status IN ('completed', 'cancelled', 'returned')
),
latest_orders AS (
    SELECT * EXCLUDE (record_id, changed_at, received_at) FROM valid_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, record_id DESC) = 1
),
current_orders AS (
    FROM latest_orders UNION ALL FROM shop_orders ANTI JOIN latest_orders USING (order_id)
)
SELECT now.*,
       CASE WHEN stored.order_id IS NULL THEN 'inserted' WHEN fed.order_id IS NULL THEN 'kept'
            WHEN stored = fed THEN 'unchanged' ELSE 'updated' END AS action
FROM current_orders AS now
LEFT JOIN shop_orders AS stored ON stored.order_id = now.order_id
LEFT JOIN latest_orders AS fed ON fed.order_id = now.order_id
