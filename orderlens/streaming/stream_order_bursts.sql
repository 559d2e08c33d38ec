-- Runs of a customer's new orders that are less than 30 minutes apart.
WITH valid_orders AS (
    SELECT * REPLACE (try_cast(order_date AS DATE) AS order_date) FROM order_feed
    WHERE COLUMNS(*) IS NOT NULL AND strftime(try_cast(order_date AS DATE), '%Y-%m-%d') = order_date
      AND order_date LIKE '____-__-__' AND order_date >= '0001' AND status IN ('completed', 'cancelled', 'returned')
),
first_orders AS (
    FROM valid_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at, record_id) = 1
),
pauses AS (
    SELECT customer_id, changed_at,
           epoch_us(changed_at) - lag(epoch_us(changed_at)) OVER (PARTITION BY customer_id ORDER BY changed_at) AS pause
    FROM first_orders ANTI JOIN shop_orders USING (order_id)
),
runs AS (
    SELECT *, count(*) FILTER (pause >= 1800e6) OVER (PARTITION BY customer_id ORDER BY changed_at) AS run FROM pauses
)
SELECT customer_id, min(changed_at) AS started_at, max(changed_at) AS ended_at, count(*) AS orders
FROM runs GROUP BY customer_id, run HAVING count(*) > 1
