-- The ten most ordered products of every seven UTC days.
WITH valid_order_items AS (
    FROM order_item_feed
    WHERE COLUMNS(*) IS NOT NULL
),
first_order_items AS (
    FROM valid_order_items
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY changed_at, record_id) = 1
),
placed AS (
    SELECT *, make_timestamp(epoch_us(changed_at))::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS period_start
    FROM first_order_items
)
SELECT period_start,
       row_number() OVER (PARTITION BY period_start ORDER BY sum(quantity) DESC, product_id) AS rank_in_period,
       product_id, product_name, sum(quantity)::BIGINT AS units, sum(quantity * placed.unit_price)::DOUBLE AS amount
FROM placed LEFT JOIN shop_products USING (product_id)
GROUP BY period_start, product_id, product_name QUALIFY rank_in_period <= 10
