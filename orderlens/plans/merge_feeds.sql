-- What a merge of the feeds does to each stored table.
WITH valid_customers AS (
    SELECT * REPLACE (try_cast(signup_date AS DATE) AS signup_date) FROM customer_feed
    WHERE COLUMNS(*) IS NOT NULL AND strftime(try_cast(signup_date AS DATE), '%Y-%m-%d') = signup_date
      AND signup_date LIKE '____-__-__' AND signup_date >= '0001'
),
latest_customers AS (
    SELECT * EXCLUDE (record_id, changed_at, received_at) FROM valid_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, record_id DESC) = 1
),
current_customers AS (
    FROM latest_customers UNION ALL FROM shop_customers ANTI JOIN latest_customers USING (customer_id)
),
valid_products AS (
    FROM product_feed
    WHERE COLUMNS(*) IS NOT NULL
),
latest_products AS (
    SELECT * EXCLUDE (record_id, changed_at, received_at) FROM valid_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, record_id DESC) = 1
),
current_products AS (
    FROM latest_products UNION ALL FROM shop_products ANTI JOIN latest_products USING (product_id)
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
counts (table_name, rows_before, rows_after, winners, unchanged, rejected) AS (
    SELECT 'customers', (SELECT count(*) FROM shop_customers), (SELECT count(*) FROM current_customers),
           (SELECT count(*) FROM latest_customers),
           (SELECT count(*) FROM (FROM latest_customers INTERSECT FROM shop_customers)),
           (SELECT count(*) FROM customer_feed) - (SELECT count(*) FROM valid_customers)
    UNION ALL
    SELECT 'products', (SELECT count(*) FROM shop_products), (SELECT count(*) FROM current_products),
           (SELECT count(*) FROM latest_products),
           (SELECT count(*) FROM (FROM latest_products INTERSECT FROM shop_products)),
           (SELECT count(*) FROM product_feed) - (SELECT count(*) FROM valid_products)
    UNION ALL
    SELECT 'orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM current_orders),
           (SELECT count(*) FROM latest_orders),
           (SELECT count(*) FROM (FROM latest_orders INTERSECT FROM shop_orders)),
           (SELECT count(*) FROM order_feed) - (SELECT count(*) FROM valid_orders)
    UNION ALL
    SELECT 'order_items', (SELECT count(*) FROM shop_order_items), (SELECT count(*) FROM current_order_items),
           (SELECT count(*) FROM latest_order_items),
           (SELECT count(*) FROM (FROM latest_order_items INTERSECT FROM shop_order_items)),
           (SELECT count(*) FROM order_item_feed) - (SELECT count(*) FROM valid_order_items)
)
SELECT table_name, rows_before, rows_after - rows_before AS inserted, winners - inserted - unchanged AS updated,
       unchanged, rejected, rows_after
FROM counts
