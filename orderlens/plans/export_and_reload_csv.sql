-- Every customer with their orders, amount and categories, from the source tables.
SELECT c.*, count(DISTINCT order_id) AS orders, coalesce(sum(quantity * line.unit_price), 0)::DOUBLE AS amount,
       count(DISTINCT category) AS categories
FROM shop_customers AS c LEFT JOIN shop_orders USING (customer_id)
LEFT JOIN shop_order_items AS line USING (order_id) LEFT JOIN shop_products USING (product_id)
GROUP BY ALL
