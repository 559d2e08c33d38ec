-- Every 14-day period of every product, spelled out.
WITH sold AS (
    SELECT product_id, order_date, sum(quantity) AS units
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE status = 'completed' AND quantity > 0 GROUP BY ALL
),
starts AS (
    SELECT product_id,
           first_sale + unnest(range((SELECT max(order_date) FROM shop_orders) - first_sale - 12))::INT AS first_day
    FROM (SELECT product_id, min(order_date) AS first_sale FROM sold GROUP BY product_id)
),
demands AS (
    SELECT s.product_id, first_day, coalesce(sum(units), 0)::BIGINT AS demand
    FROM starts s LEFT JOIN sold ON sold.product_id = s.product_id AND order_date BETWEEN first_day AND first_day + 13
    GROUP BY ALL
),
targets AS (
    SELECT product_id, list(demand ORDER BY demand)[(count(*) * 95 + 99) // 100] AS target
    FROM demands GROUP BY product_id
)
SELECT product_id, count(demand) AS periods, avg(demand) AS mean_units, max(target) AS target_units,
       max(demand) AS peak_units, sum((demand > target)::INT)::BIGINT AS short_periods
FROM shop_products LEFT JOIN demands USING (product_id) LEFT JOIN targets USING (product_id)
GROUP BY product_id
