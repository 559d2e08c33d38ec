-- Every order record once, with its outcome.
WITH valid_orders AS (
    SELECT * REPLACE (try_cast(order_date AS DATE) AS order_date) FROM order_feed
    WHERE COLUMNS(*) IS NOT NULL AND strftime(try_cast(order_date AS DATE), '%Y-%m-%d') = order_date
      AND order_date LIKE '____-__-__' AND order_date >= '0001' AND status IN ('completed', 'cancelled', 'returned')
)
SELECT DISTINCT raw.record_id, raw.order_id, raw.customer_id, valid_orders.order_date, raw.status,
       CASE WHEN valid_orders.record_id IS NOT NULL THEN 'accepted'
            WHEN raw.order_id IS NULL OR raw.customer_id IS NULL OR raw.order_date IS NULL OR raw.status IS NULL
                THEN 'null_value'
            WHEN strftime(try_cast(raw.order_date AS DATE), '%Y-%m-%d') = raw.order_date
                AND raw.order_date LIKE '____-__-__' AND raw.order_date >= '0001' THEN 'bad_status'
            ELSE 'bad_date' END AS outcome
FROM (SELECT DISTINCT * FROM order_feed) AS raw LEFT JOIN valid_orders ON valid_orders.record_id = raw.record_id
