-- Cumulative revenue per customer of each cohort, by months since signup.
WITH sales AS (
    SELECT *, quantity * unit_price AS amount, strftime(order_date, '%Y-%m') AS month
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE status = 'completed'
),
ages AS (
    SELECT strftime(signup_date, '%Y-%m') AS cohort_month, count(*) AS cohort_size,
           unnest(range(date_diff('month', min(signup_date), (SELECT max(order_date) FROM shop_orders)) + 1)) AS age
    FROM shop_customers GROUP BY 1
),
earned AS (
    SELECT strftime(signup_date, '%Y-%m') AS cohort_month, date_diff('month', signup_date, order_date) AS age,
           sum(amount) AS total
    FROM sales JOIN shop_customers USING (customer_id) GROUP BY 1, 2
)
SELECT cohort_month, age AS months_since_signup, cohort_size, coalesce(total, 0)::DOUBLE AS revenue,
       (sum(coalesce(total, 0)) OVER (PARTITION BY cohort_month ORDER BY age))::DOUBLE AS cumulative_revenue,
       cumulative_revenue / cohort_size AS value_per_customer
FROM ages LEFT JOIN earned USING (cohort_month, age)
