-- The cells of the retention matrix, empty ones included.
WITH members AS (
    SELECT customer_id, strftime(signup_date, '%Y-%m') AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM shop_customers
),
retention AS (
    SELECT cohort_month, strftime(order_date, '%Y-%m') AS order_month, count(DISTINCT customer_id) AS active_customers,
           cohort_size, round(10000 * active_customers / cohort_size) / 100 AS pct_active
    FROM members JOIN shop_orders USING (customer_id)
    WHERE status = 'completed' AND order_month >= cohort_month GROUP BY 1, 2, 4
),
cells AS (
    SELECT cohort_month, unnest((SELECT list(DISTINCT order_month) FROM retention)) AS order_month
    FROM retention GROUP BY 1
)
SELECT cohort_month, order_month, dense_rank() OVER (ORDER BY order_month) AS column_no, pct_active
FROM cells LEFT JOIN retention USING (cohort_month, order_month)
