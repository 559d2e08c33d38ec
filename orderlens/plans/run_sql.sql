-- Orders, units and amount by state, category and status.
SELECT state, category, status, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
       sum(quantity * line.unit_price)::DOUBLE AS amount, max(order_date) AS last_order_date
FROM shop_order_items AS line JOIN shop_orders USING (order_id)
JOIN shop_customers USING (customer_id) JOIN shop_products USING (product_id)
GROUP BY ALL
