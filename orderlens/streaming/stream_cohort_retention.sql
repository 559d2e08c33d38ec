-- Cohort retention of the current customers and orders.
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
members AS (
    SELECT customer_id, strftime(signup_date, '%Y-%m') AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM current_customers
),
retention AS (
    SELECT cohort_month, strftime(order_date, '%Y-%m') AS order_month, count(DISTINCT customer_id) AS active_customers,
           cohort_size, round(10000 * active_customers / cohort_size) / 100 AS pct_active
    FROM members JOIN current_orders USING (customer_id)
    WHERE status = 'completed' AND order_month >= cohort_month GROUP BY 1, 2, 4
)
FROM retention ORDER BY 1, 2
