-- Every line with its order, customer and product.
SELECT order_item_id, order_id, product_id, quantity::BIGINT AS quantity,
       (quantity * line.unit_price)::DOUBLE AS amount,
       customer_id, order_date, status, state, strftime(signup_date, '%Y-%m') AS cohort_month,
       category, p.unit_price::DOUBLE AS list_price,
       (sum(quantity * line.unit_price) OVER (PARTITION BY order_id))::DOUBLE AS order_total
FROM shop_order_items AS line LEFT JOIN shop_orders USING (order_id)
LEFT JOIN shop_customers USING (customer_id) LEFT JOIN shop_products AS p USING (product_id)
