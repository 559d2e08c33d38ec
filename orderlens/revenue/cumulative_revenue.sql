-- Monthly revenue with its running total.
WITH sales AS (
    SELECT *, quantity * unit_price AS amount, strftime(order_date, '%Y-%m') AS month
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE status = 'completed'
)
SELECT month, sum(amount)::DOUBLE AS revenue, (sum(sum(amount)) OVER (ORDER BY month))::DOUBLE AS cumulative_revenue
FROM sales GROUP BY month ORDER BY ALL
