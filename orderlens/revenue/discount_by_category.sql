-- Prices paid against list prices per category and month.
WITH sales AS (
    SELECT *, quantity * unit_price AS amount, strftime(order_date, '%Y-%m') AS month
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE status = 'completed'
),
listed AS (
    SELECT category, month, amount, quantity * p.unit_price AS at_list, sales.unit_price - p.unit_price AS markup
    FROM sales JOIN shop_products AS p USING (product_id)
)
SELECT category, month, sum(at_list)::DOUBLE AS list_value, sum(amount)::DOUBLE AS revenue,
       round(1000000 * sum(at_list - amount) / nullif(100 * sum(at_list), 0)) / 100 AS discount_pct,
       count(*) AS line_count,
       count(*) FILTER (markup < 0) AS lines_below_list, count(*) FILTER (markup > 0) AS lines_above_list
FROM listed GROUP BY ALL
