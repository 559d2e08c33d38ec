-- The findings for files whose columns are the usual ones: feeds add an envelope and hold dates as text.
WITH filled AS (
    SELECT 'stored' AS data_set, 'customers' AS table_name, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM shop_customers) ON COLUMNS(*))
    UNION ALL SELECT 'stored', 'products', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM shop_products) ON COLUMNS(*))
    UNION ALL SELECT 'stored', 'orders', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM shop_orders) ON COLUMNS(*))
    UNION ALL
    SELECT 'stored', 'order_items', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM shop_order_items) ON COLUMNS(*))
    UNION ALL SELECT 'feeds', 'customers', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM customer_feed) ON COLUMNS(*))
    UNION ALL SELECT 'feeds', 'products', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM product_feed) ON COLUMNS(*))
    UNION ALL SELECT 'feeds', 'orders', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM order_feed) ON COLUMNS(*))
    UNION ALL
    SELECT 'feeds', 'order_items', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM order_item_feed) ON COLUMNS(*))
),
date_texts AS (
    SELECT 'signup_date' AS name, signup_date AS text FROM customer_feed
    UNION ALL SELECT 'order_date', order_date FROM order_feed
),
unfit AS (
    SELECT 'feeds' AS data_set, name,
           count(text) - count(*) FILTER (
               strftime(try_cast(text AS DATE), '%Y-%m-%d') = text AND text LIKE '____-__-__' AND text >= '0001'
           ) AS unfit_values
    FROM date_texts GROUP BY name
)
SELECT data_set, table_name, name AS column_name,
       CASE WHEN name IN ('record_id', 'changed_at', 'received_at') THEN 'extra'
            WHEN data_set = 'feeds' AND name IN ('signup_date', 'order_date') THEN 'other_type'
            ELSE 'ok' END AS verdict,
       value AS filled_values, coalesce(unfit_values, 0) AS unfit_values
FROM filled LEFT JOIN unfit USING (data_set, name)
