-- The catalog in classes by cumulative share of revenue.
WITH sales AS (
    SELECT *, quantity * unit_price AS amount, strftime(order_date, '%Y-%m') AS month
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE status = 'completed'
),
earned AS (
    SELECT product_id, coalesce(sum(amount), 0) AS total
    FROM shop_products LEFT JOIN sales USING (product_id) GROUP BY ALL
),
ranked AS (
    SELECT product_id, row_number() OVER best_first AS revenue_rank,
           sum(total) OVER best_first AS so_far, sum(total) OVER () AS overall
    FROM earned WHERE total > 0 WINDOW best_first AS (ORDER BY total DESC, product_id)
)
SELECT product_id, total::DOUBLE AS revenue, revenue_rank, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN so_far IS NULL THEN 'none' WHEN so_far - total < 0.8 * overall THEN 'A'
            WHEN so_far - total < 0.95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM earned LEFT JOIN ranked USING (product_id)
