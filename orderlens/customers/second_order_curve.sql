-- The Kaplan-Meier curve of the days to a second order.
WITH histories AS (
    SELECT list_sort(list(order_date)) AS days FROM shop_orders GROUP BY customer_id
),
durations AS (
    SELECT coalesce(days[2], (SELECT max(order_date) FROM shop_orders)) - days[1] AS duration_days,
           count(days[2]) AS repeaters, count(*) - count(days[2]) AS censored
    FROM histories GROUP BY 1
),
risks AS (
    SELECT *, (sum(repeaters + censored) OVER (ORDER BY duration_days DESC))::BIGINT AS at_risk FROM durations
)
SELECT duration_days, at_risk, repeaters, censored,
       1 - product(1 - repeaters / at_risk) OVER (ORDER BY duration_days) AS repeat_share
FROM risks ORDER BY 1
