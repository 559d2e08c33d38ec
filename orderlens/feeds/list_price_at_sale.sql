-- The list price in force when each incoming line was first made.
WITH valid_order_items AS (
    FROM order_item_feed
    WHERE COLUMNS(*) IS NOT NULL
),
first_order_items AS (
    FROM valid_order_items
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY changed_at, record_id) = 1
),
valid_products AS (
    FROM product_feed
    WHERE COLUMNS(*) IS NOT NULL
),
prices AS (
    FROM valid_products QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY record_id DESC) = 1
)
SELECT order_item_id, line.product_id, line.unit_price::DOUBLE AS paid_price,
       coalesce(prices.unit_price, stored.unit_price)::DOUBLE AS list_price,
       CASE WHEN prices.unit_price IS NOT NULL THEN 'feed' WHEN stored.unit_price IS NOT NULL THEN 'stored'
            ELSE 'none' END AS price_source,
       (quantity * (coalesce(prices.unit_price, stored.unit_price) - line.unit_price))::DOUBLE AS discount_amount
FROM first_order_items AS line
ASOF LEFT JOIN prices ON prices.product_id = line.product_id AND prices.changed_at <= line.changed_at
LEFT JOIN shop_products AS stored ON stored.product_id = line.product_id
