-- The active share of each signup cohort per month.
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
)
FROM retention ORDER BY 1, 2
