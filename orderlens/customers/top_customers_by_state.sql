-- The three highest spenders of each state, ties kept.
WITH sales AS (
    SELECT *, quantity * unit_price AS amount, strftime(order_date, '%Y-%m') AS month
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE status = 'completed'
)
SELECT state, customer_name, sum(amount)::DOUBLE AS lifetime_spend, rank() OVER by_spend AS rank_in_state
FROM sales JOIN shop_customers USING (customer_id) GROUP BY customer_id, state, customer_name
WINDOW by_spend AS (PARTITION BY state ORDER BY sum(amount) DESC)
QUALIFY rank_in_state <= 3 ORDER BY 1, 4, customer_id
