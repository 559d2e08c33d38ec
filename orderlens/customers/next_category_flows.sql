-- Transitions between the categories of a customer's consecutive orders.
WITH sales AS (
    SELECT *, quantity * unit_price AS amount, strftime(order_date, '%Y-%m') AS month
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE status = 'completed'
),
visits AS (
    SELECT DISTINCT customer_id, order_date, category,
           dense_rank() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS order_no
    FROM sales JOIN shop_products USING (product_id)
)
SELECT a.category AS from_category, b.category AS to_category, count(*) AS transitions,
       count(DISTINCT a.customer_id) AS customers, avg(b.order_date - a.order_date) AS mean_days,
       count(*) / sum(count(*)) OVER (PARTITION BY a.category) AS share
FROM visits AS a JOIN visits AS b ON a.customer_id = b.customer_id AND a.order_no + 1 = b.order_no GROUP BY 1, 2
