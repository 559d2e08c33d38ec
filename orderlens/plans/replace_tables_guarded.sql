-- Two all-or-nothing loads into one empty target: the stored tables, then the raw feeds.
WITH offers (attempt, table_name, rows_offered, violations) AS (
    SELECT 'stored', 'customers', count(*),
           5 * count(*) - count(DISTINCT customer_id)
           - count(customer_name) - count(city) - count(state) - count(signup_date)
    FROM shop_customers
    UNION ALL
    SELECT 'stored', 'products', count(*),
           4 * count(*) - count(DISTINCT product_id)
           - count(product_name) - count(category) - count(unit_price)
    FROM shop_products
    UNION ALL
    SELECT 'stored', 'orders', count(*),
           4 * count(*) - count(DISTINCT order_id)
           - count(customer_id) - count(order_date) - count(status)
           + count(*) FILTER (status NOT IN ('completed', 'cancelled', 'returned'))
    FROM shop_orders
    UNION ALL
    SELECT 'stored', 'order_items', count(*),
           5 * count(*) - count(DISTINCT order_item_id)
           - count(order_id) - count(product_id) - count(quantity) - count(unit_price)
    FROM shop_order_items
    UNION ALL
    SELECT 'feeds', 'customers', count(*),
           5 * count(*) - count(DISTINCT customer_id)
           - count(customer_name) - count(city) - count(state)
           - count(*) FILTER (strftime(try_cast(signup_date AS DATE), '%Y-%m-%d') = signup_date
                              AND signup_date LIKE '____-__-__' AND signup_date >= '0001')
    FROM customer_feed
    UNION ALL
    SELECT 'feeds', 'products', count(*),
           4 * count(*) - count(DISTINCT product_id)
           - count(product_name) - count(category) - count(unit_price)
    FROM product_feed
    UNION ALL
    SELECT 'feeds', 'orders', count(*),
           4 * count(*) - count(DISTINCT order_id)
           - count(customer_id) - count(*) FILTER (status IN ('completed', 'cancelled', 'returned'))
           - count(*) FILTER (strftime(try_cast(order_date AS DATE), '%Y-%m-%d') = order_date
                              AND order_date LIKE '____-__-__' AND order_date >= '0001')
    FROM order_feed
    UNION ALL
    SELECT 'feeds', 'order_items', count(*),
           5 * count(*) - count(DISTINCT order_item_id)
           - count(order_id) - count(product_id) - count(quantity) - count(unit_price)
    FROM order_item_feed
),
verdicts AS (
    SELECT *, sum(violations) OVER (PARTITION BY attempt) = 0 AS accepted FROM offers
)
SELECT *, coalesce(last_value(if(accepted, rows_offered, NULL) IGNORE NULLS) OVER so_far, 0) AS rows_after
FROM verdicts WINDOW so_far AS (PARTITION BY table_name ORDER BY attempt = 'feeds')
