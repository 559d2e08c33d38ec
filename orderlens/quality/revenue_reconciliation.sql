-- Every line's value by status and by known customer and product.
SELECT coalesce(status, 'no_order') AS status, c.customer_id IS NOT NULL AS known_customer,
       p.product_id IS NOT NULL AS known_product, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(quantity * line.unit_price)::DOUBLE AS amount
FROM shop_order_items AS line LEFT JOIN shop_orders USING (order_id)
LEFT JOIN shop_customers AS c USING (customer_id) LEFT JOIN shop_products AS p USING (product_id)
GROUP BY 1, 2, 3
