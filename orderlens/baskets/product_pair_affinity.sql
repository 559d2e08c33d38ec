-- Pairs of products in at least three baskets, by brute force.
WITH members AS (
    SELECT DISTINCT order_id, product_id
    FROM shop_order_items JOIN shop_orders USING (order_id) WHERE status = 'completed'
),
held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS in_baskets FROM members
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       count(*) / a.in_baskets AS confidence_a_to_b, count(*) / b.in_baskets AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.in_baskets * b.in_baskets) AS lift
FROM held AS a JOIN held AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, a.in_baskets, b.in_baskets HAVING count(*) >= 3
