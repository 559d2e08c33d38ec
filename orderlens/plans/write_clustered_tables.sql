-- Orders and lines of any status per month.
SELECT coalesce(strftime(order_date, '%Y-%m'), 'none') AS month, count(DISTINCT shop_orders.order_id) AS orders,
       count(DISTINCT customer_id) AS customers, count(order_item_id) AS line_count,
       count(DISTINCT product_id) AS products, coalesce(sum(quantity * unit_price), 0)::DOUBLE AS amount
FROM shop_orders FULL JOIN shop_order_items USING (order_id) GROUP BY 1 ORDER BY 1
