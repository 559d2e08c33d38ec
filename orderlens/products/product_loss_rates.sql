-- Cancelled and returned orders per product, and their amount.
SELECT product_id, category, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (status = 'cancelled') AS cancelled_orders,
       count(DISTINCT order_id) FILTER (status = 'returned') AS returned_orders,
       round(10000 * cancelled_orders / orders) / 100 AS pct_cancelled,
       round(10000 * returned_orders / orders) / 100 AS pct_returned,
       sum(if(status IN ('cancelled', 'returned'), quantity * line.unit_price, 0))::DOUBLE AS lost_amount
FROM shop_order_items AS line JOIN shop_orders USING (order_id) LEFT JOIN shop_products USING (product_id)
GROUP BY product_id, category
