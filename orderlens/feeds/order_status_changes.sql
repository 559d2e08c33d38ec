-- Moves between order statuses per UTC month.
WITH valid_orders AS (
    SELECT * REPLACE (try_cast(order_date AS DATE) AS order_date) FROM order_feed
    WHERE COLUMNS(*) IS NOT NULL AND strftime(try_cast(order_date AS DATE), '%Y-%m-%d') = order_date
      AND order_date LIKE '____-__-__' AND order_date >= '0001' AND status IN ('completed', 'cancelled', 'returned')
),
history AS (
    SELECT *, make_timestamp(epoch_us(changed_at))::DATE AS day,
           lag(status) OVER (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, record_id) AS from_status
    FROM (FROM valid_orders UNION BY NAME FROM shop_orders)
)
SELECT strftime(day, '%Y-%m') AS change_month, from_status, status AS to_status, count(*) AS changes,
       count(DISTINCT order_id) AS orders, avg(day - order_date) AS mean_days
FROM history WHERE from_status <> status GROUP BY 1, 2, 3
