-- New, retained, reactivated and lapsed buyers per month.
WITH active AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS first_day, sum(quantity * unit_price) AS amount,
           first_day = min(first_day) OVER (PARTITION BY customer_id) AS is_new
    FROM shop_orders LEFT JOIN shop_order_items USING (order_id) WHERE status = 'completed' GROUP BY 1, 2
),
carried AS (
    SELECT customer_id, (first_day + INTERVAL 1 MONTH)::DATE AS first_day, true AS was_active FROM active
),
months AS (
    SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH))::DATE AS first_day FROM active
),
flows AS (
    FROM active FULL JOIN carried USING (customer_id, first_day)
)
SELECT strftime(first_day, '%Y-%m') AS month,
       count(*) FILTER (is_new) AS new_customers,
       count(*) FILTER (NOT is_new AND was_active) AS retained_customers,
       count(*) FILTER (NOT is_new AND was_active IS NULL) AS reactivated_customers,
       count(*) FILTER (is_new IS NULL AND was_active) AS lapsed_customers,
       coalesce(sum(amount) FILTER (is_new), 0)::DOUBLE AS new_revenue,
       coalesce(sum(amount) FILTER (NOT is_new), 0)::DOUBLE AS returning_revenue
FROM months LEFT JOIN flows USING (first_day) GROUP BY 1 ORDER BY 1
