-- Distinct buyers in the 1, 7, 30 and 365 days that end on each day.
WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day FROM shop_orders
)
SELECT day AS activity_date,
       count(DISTINCT customer_id) FILTER (day - order_date < 1) AS active_1d,
       count(DISTINCT customer_id) FILTER (day - order_date < 7) AS active_7d,
       count(DISTINCT customer_id) FILTER (day - order_date < 30) AS active_30d,
       count(DISTINCT customer_id) AS active_365d
FROM days LEFT JOIN (FROM shop_orders WHERE status = 'completed') ON order_date BETWEEN day - 364 AND day
GROUP BY 1 ORDER BY 1
