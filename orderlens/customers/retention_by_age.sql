-- The active share of customers by months since signup, among those who have reached that age.
WITH ages AS (
    SELECT customer_id, date_trunc('month', signup_date) AS cohort,
           unnest(range(date_diff('month', signup_date, (SELECT max(order_date) FROM shop_orders)) + 1)) AS age
    FROM shop_customers
),
active AS (
    SELECT DISTINCT customer_id, date_diff('month', signup_date, order_date) AS age, true AS ordered
    FROM shop_orders JOIN shop_customers USING (customer_id) WHERE status = 'completed'
)
SELECT age AS months_since_signup, count(DISTINCT cohort) AS cohorts, count(*) AS customers,
       count(ordered) AS active_customers, round(10000 * count(ordered) / count(*)) / 100 AS pct_active
FROM ages LEFT JOIN active USING (customer_id, age) GROUP BY 1 ORDER BY 1
