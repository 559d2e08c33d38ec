-- The ten known products with the most revenue in each state.
WITH sales AS (
    SELECT *, quantity * unit_price AS amount, strftime(order_date, '%Y-%m') AS month
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE status = 'completed'
),
sold AS (
    SELECT state, product_id, sum(quantity) AS units, sum(amount) AS total,
           sum(total) OVER (PARTITION BY state) AS state_total
    FROM sales JOIN shop_customers USING (customer_id) GROUP BY state, product_id
)
SELECT state, row_number() OVER (PARTITION BY state ORDER BY total DESC, product_id) AS rank_in_state,
       product_id, product_name, units::BIGINT AS units_sold, total::DOUBLE AS revenue,
       round(1000000 * total / nullif(100 * state_total, 0)) / 100 AS pct_of_state
FROM sold JOIN shop_products USING (product_id) QUALIFY rank_in_state <= 10
