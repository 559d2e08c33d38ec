-- One profile row per customer.
WITH sales AS (
    SELECT *, quantity * unit_price AS amount, strftime(order_date, '%Y-%m') AS month
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE status = 'completed'
),
placed AS (
    SELECT customer_id, count(*) AS orders, count(*) FILTER (status = 'completed') AS completed,
           count(*) FILTER (status = 'returned') AS returned
    FROM shop_orders GROUP BY 1
),
gaps AS (
    SELECT customer_id, order_date,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM shop_orders WHERE status = 'completed'
),
spans AS (
    SELECT customer_id, min(order_date) AS earliest, max(order_date) AS latest, max(gap) AS gap FROM gaps GROUP BY 1
),
bought AS (
    SELECT customer_id, sum(amount) AS spend, count(DISTINCT product_id) AS products FROM sales GROUP BY 1
),
favourites AS (
    SELECT customer_id, category FROM sales JOIN shop_products USING (product_id) GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(amount) DESC, category) = 1
)
SELECT customer_id, coalesce(orders, 0) AS orders, coalesce(completed, 0) AS completed_orders,
       coalesce(returned, 0) AS returned_orders, earliest AS first_order_date, latest AS last_order_date,
       gap AS longest_gap_days, coalesce(spend, 0)::DOUBLE AS lifetime_spend, coalesce(products, 0) AS products,
       category AS top_category
FROM shop_customers LEFT JOIN placed USING (customer_id) LEFT JOIN spans USING (customer_id)
LEFT JOIN bought USING (customer_id) LEFT JOIN favourites USING (customer_id)
