-- Gapless numbers for orders and their first lines.
WITH sizes AS (
    SELECT order_id, count(*) AS line_count FROM shop_order_items GROUP BY 1
)
SELECT order_id, customer_id, order_date, row_number() OVER in_sequence AS new_order_id,
       (1 + sum(line_count) OVER in_sequence - line_count)::BIGINT AS first_item_id
FROM shop_orders LEFT JOIN sizes USING (order_id)
WINDOW in_sequence AS (ORDER BY customer_id, order_date, order_id)
