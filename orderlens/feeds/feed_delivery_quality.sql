-- Replayed, late and overtaken records per feed and UTC day.
WITH arrivals AS (
    SELECT 'customer_feed' AS feed, record_id, customer_id AS key, changed_at, received_at FROM customer_feed
    UNION ALL
    SELECT 'product_feed' AS feed, record_id, product_id AS key, changed_at, received_at FROM product_feed
    UNION ALL
    SELECT 'order_feed' AS feed, record_id, order_id AS key, changed_at, received_at FROM order_feed
    UNION ALL
    SELECT 'order_item_feed' AS feed, record_id, order_item_id AS key, changed_at, received_at FROM order_item_feed
),
judged AS (
    SELECT *, (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS delay, EXISTS (
               FROM arrivals AS other WHERE other.feed = own.feed AND other.key = own.key
               AND other.changed_at > own.changed_at AND other.received_at < own.received_at
           ) AS overtaken
    FROM arrivals AS own
)
SELECT feed, make_timestamp(epoch_us(received_at))::DATE AS received_date, count(*) AS row_count,
       count(DISTINCT record_id) AS records, count(DISTINCT record_id) FILTER (delay > 3600) AS late_records,
       count(DISTINCT record_id) FILTER (overtaken) AS overtaken_records, max(delay) AS max_delay_seconds
FROM judged GROUP BY 1, 2
