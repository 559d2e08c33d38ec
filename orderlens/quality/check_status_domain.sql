-- Feed orders with an unknown status.
WITH findings (table_name, rule, column_name, violations) AS (
    SELECT 'order_feed', 'status_domain', 'status', count(*)
    FROM order_feed WHERE status NOT IN ('completed', 'cancelled', 'returned')
)
FROM findings
