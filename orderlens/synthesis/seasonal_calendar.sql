-- Days weighted by month and growth, with expected and real orders.
WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day FROM shop_orders
),
weighted AS (
    SELECT day, (SELECT count(*) FROM shop_orders WHERE order_date = day) AS orders,
           [1.0, 0.75, 0.85, 0.9, 0.95, 0.9, 0.95, 1.0, 1.1, 1.4, 1.5, 1.2][month(day)]
           * (1 + 0.5 * percent_rank() OVER (ORDER BY day)) AS weight
    FROM days
)
SELECT day AS calendar_date, weight, sum(weight) OVER (ORDER BY day) AS cumulative_weight, orders,
       sum(orders) OVER () * weight / sum(weight) OVER () AS expected_orders
FROM weighted ORDER BY 1
