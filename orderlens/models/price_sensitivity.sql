-- Log quantity regressed on log relative price, per category.
WITH sales AS (
    SELECT *, quantity * unit_price AS amount, strftime(order_date, '%Y-%m') AS month
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE status = 'completed'
),
points AS (
    SELECT category, ln((100 * sales.unit_price)::BIGINT / (100 * p.unit_price)::BIGINT) AS x, ln(quantity) AS y
    FROM sales JOIN shop_products AS p USING (product_id) WHERE least(quantity, sales.unit_price, p.unit_price) > 0
)
SELECT category, count(*) AS line_count,
       if(min(x) < max(x), round(regr_slope(y, x), 6), NULL) AS elasticity,
       if(min(x) < max(x), round(regr_intercept(y, x), 6), NULL) AS intercept
FROM points GROUP BY 1
