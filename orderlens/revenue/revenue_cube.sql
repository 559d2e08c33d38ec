-- Revenue, orders and buyers by month, state and category, with all subtotals.
WITH sales AS (
    SELECT *, quantity * unit_price AS amount, strftime(order_date, '%Y-%m') AS month
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE status = 'completed'
)
SELECT month, state, category, sum(amount)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers
FROM sales JOIN shop_customers USING (customer_id) JOIN shop_products USING (product_id)
GROUP BY CUBE (month, state, category) HAVING count(*) > 0
