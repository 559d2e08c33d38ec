-- Nulls per required feed column.
WITH findings (table_name, rule, column_name, violations) AS (
    SELECT 'customer_feed', 'not_null', name, value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(['customer_name', 'city', 'state', 'signup_date']))
                   FROM customer_feed) ON COLUMNS(*))
    UNION ALL
    SELECT 'product_feed', 'not_null', name, value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(['product_name', 'category', 'unit_price']))
                   FROM product_feed) ON COLUMNS(*))
    UNION ALL
    SELECT 'order_feed', 'not_null', name, value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(['customer_id', 'order_date', 'status']))
                   FROM order_feed) ON COLUMNS(*))
    UNION ALL
    SELECT 'order_item_feed', 'not_null', name, value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(['order_id', 'product_id', 'quantity', 'unit_price']))
                   FROM order_item_feed) ON COLUMNS(*))
)
FROM findings
