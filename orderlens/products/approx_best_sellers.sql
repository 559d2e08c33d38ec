-- The products on at least 0.5% of all lines, counted exactly.
SELECT product_id, count(*) AS approx_lines FROM shop_order_items
GROUP BY product_id QUALIFY 200 * count(*) >= sum(count(*)) OVER ()
