-- What becomes of the feed rows in a full load.
WITH valid_customers AS (
    SELECT * REPLACE (try_cast(signup_date AS DATE) AS signup_date) FROM customer_feed
    WHERE COLUMNS(*) IS NOT NULL AND strftime(try_cast(signup_date AS DATE), '%Y-%m-%d') = signup_date
      AND signup_date LIKE '____-__-__' AND signup_date >= '0001'
),
latest_customers AS (
    SELECT * EXCLUDE (record_id, changed_at, received_at) FROM valid_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, record_id DESC) = 1
),
valid_products AS (
    FROM product_feed
    WHERE COLUMNS(*) IS NOT NULL
),
latest_products AS (
    SELECT * EXCLUDE (record_id, changed_at, received_at) FROM valid_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, record_id DESC) = 1
),
valid_orders AS (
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
counts (table_name, rows_read, rows_valid, rows_loaded, orphan_rows) AS (
    SELECT 'customers', (SELECT count(*) FROM customer_feed), (SELECT count(*) FROM valid_customers),
           (SELECT count(*) FROM latest_customers),
           0
    UNION ALL
    SELECT 'products', (SELECT count(*) FROM product_feed), (SELECT count(*) FROM valid_products),
           (SELECT count(*) FROM latest_products),
           0
    UNION ALL
    SELECT 'orders', (SELECT count(*) FROM order_feed), (SELECT count(*) FROM valid_orders),
           (SELECT count(*) FROM latest_orders),
           (SELECT count(*) FROM latest_orders
            WHERE customer_id NOT IN (SELECT customer_id FROM latest_customers))
    UNION ALL
    SELECT 'order_items', (SELECT count(*) FROM order_item_feed), (SELECT count(*) FROM valid_order_items),
           (SELECT count(*) FROM latest_order_items),
           (SELECT count(*) FROM latest_order_items
            WHERE order_id NOT IN (SELECT order_id FROM latest_orders)
               OR product_id NOT IN (SELECT product_id FROM latest_products))
)
SELECT table_name, rows_read, rows_read - rows_valid AS rows_rejected, rows_valid - rows_loaded AS rows_superseded,
       rows_loaded, orphan_rows
FROM counts
