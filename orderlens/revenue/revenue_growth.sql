-- Monthly revenue with its change on the nearest earlier month.
WITH sales AS (
    SELECT *, quantity * unit_price AS amount, strftime(order_date, '%Y-%m') AS month
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE status = 'completed'
),
steps AS (
    SELECT month, sum(amount) AS total, count(DISTINCT order_id) AS orders,
           sum(total) OVER in_time AS so_far, lag(total) OVER in_time AS earlier
    FROM sales GROUP BY month WINDOW in_time AS (ORDER BY month)
)
SELECT month, total::DOUBLE AS revenue, (total - earlier)::DOUBLE AS change_vs_prev_month,
       round(1000000 * (total - earlier) / nullif(100 * earlier, 0)) / 100 AS pct_change_vs_prev_month
FROM steps ORDER BY ALL
