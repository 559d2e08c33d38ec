-- Revenue per category and its share of all sales.
WITH sales AS (
    SELECT *, quantity * unit_price AS amount, strftime(order_date, '%Y-%m') AS month
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE status = 'completed'
)
SELECT category, sum(amount)::DOUBLE AS category_revenue,
       round(1000000 * sum(amount) / nullif(100 * (SELECT sum(amount) FROM sales), 0)) / 100 AS pct_of_total_revenue
FROM sales JOIN shop_products USING (product_id) GROUP BY 1 ORDER BY 2 DESC, 1
