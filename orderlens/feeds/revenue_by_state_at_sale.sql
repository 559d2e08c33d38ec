-- Current revenue by the customer's state on the order date and their state now.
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
valid_customers AS (
    SELECT * REPLACE (try_cast(signup_date AS DATE) AS signup_date) FROM customer_feed
    WHERE COLUMNS(*) IS NOT NULL AND strftime(try_cast(signup_date AS DATE), '%Y-%m-%d') = signup_date
      AND signup_date LIKE '____-__-__' AND signup_date >= '0001'
),
addresses AS (
    SELECT customer_id, state, make_timestamp(epoch_us(changed_at)) AS since, record_id FROM valid_customers
    UNION ALL
    SELECT customer_id, state, '-infinity'::TIMESTAMP, 0 FROM shop_customers
),
sold AS (
    SELECT order_id, customer_id, order_date, sum(quantity * unit_price) AS amount
    FROM current_orders JOIN current_order_items USING (order_id) WHERE status = 'completed' GROUP BY ALL
),
located AS (
    SELECT amount, last(state ORDER BY since, record_id) FILTER (since::DATE <= order_date) AS state_at_sale,
           last(state ORDER BY since, record_id) AS state_now
    FROM sold LEFT JOIN addresses USING (customer_id) GROUP BY order_id, amount
)
SELECT state_at_sale, state_now, count(*) AS orders, sum(amount)::DOUBLE AS revenue FROM located GROUP BY ALL
