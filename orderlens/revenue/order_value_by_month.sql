-- Mean, median and 90th percentile of order value per month.
WITH sales AS (
    SELECT *, quantity * unit_price AS amount, strftime(order_date, '%Y-%m') AS month
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE status = 'completed'
),
sold AS (
    SELECT month, sum(amount) AS amount, sum(quantity) AS units, count(*) AS line_count
    FROM sales GROUP BY order_id, month
)
SELECT month, count(*) AS orders, avg(amount)::DOUBLE AS mean_value,
       avg(line_count) AS mean_lines, avg(units) AS mean_units,
       list_sort(list(amount))[(count(*) + 1) // 2]::DOUBLE AS median_value,
       list_sort(list(amount))[(9 * count(*) + 9) // 10]::DOUBLE AS p90_value
FROM sold GROUP BY month ORDER BY ALL
