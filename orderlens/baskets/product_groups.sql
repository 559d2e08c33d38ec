-- Groups of strongly linked products, by transitive closure.
WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_id
    FROM shop_order_items JOIN shop_orders USING (order_id) WHERE status = 'completed'
),
held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS in_baskets FROM members
),
links AS (
    SELECT a.product_id, b.product_id AS neighbour
    FROM held AS a JOIN held AS b USING (order_id)
    GROUP BY 1, 2 HAVING count(*) >= 3 AND 10 * count(*) >= max(greatest(a.in_baskets, b.in_baskets))
),
reached AS (
    SELECT product_id, product_id AS origin FROM members
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (product_id)
)
SELECT product_id, min(origin) AS group_id, count(*) AS group_size FROM reached GROUP BY 1
