-- The ten known products with the most revenue.
WITH sales AS (
    SELECT *, quantity * unit_price AS amount, strftime(order_date, '%Y-%m') AS month
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE status = 'completed'
)
SELECT product_name, category, sum(quantity)::BIGINT AS units_sold, sum(amount)::DOUBLE AS revenue
FROM sales JOIN shop_products USING (product_id)
GROUP BY product_id, product_name, category ORDER BY sum(amount) DESC, product_id LIMIT 10
