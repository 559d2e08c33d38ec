-- Monthly revenue before and after the feeds, each computed in full.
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
),
valid_order_items AS (
    FROM order_item_feed
    WHERE COLUMNS(*) IS NOT NULL
),
latest_order_items AS (
    SELECT * EXCLUDE (record_id, changed_at, received_at) FROM valid_order_items
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY changed_at DESC, record_id DESC) = 1
),
current_order_items AS (
    FROM latest_order_items UNION ALL FROM shop_order_items ANTI JOIN latest_order_items USING (order_item_id)
),
stored AS (
    SELECT strftime(order_date, '%Y-%m') AS month, sum(quantity * unit_price)::DOUBLE AS revenue,
           count(DISTINCT order_id) AS orders
    FROM shop_orders JOIN shop_order_items USING (order_id) WHERE status = 'completed' GROUP BY 1
),
restated AS (
    SELECT strftime(order_date, '%Y-%m') AS month, sum(quantity * unit_price)::DOUBLE AS revenue,
           count(DISTINCT order_id) AS orders
    FROM current_orders JOIN current_order_items USING (order_id) WHERE status = 'completed' GROUP BY 1
)
SELECT month, coalesce(stored.revenue, 0) AS revenue_before, coalesce(stored.orders, 0) AS orders_before,
       coalesce(restated.revenue, 0) AS revenue_after, coalesce(restated.orders, 0) AS orders_after,
       revenue_before <> revenue_after OR orders_before <> orders_after AS changed
FROM stored FULL JOIN restated USING (month) ORDER BY 1
