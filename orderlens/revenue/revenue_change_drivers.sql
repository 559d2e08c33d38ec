-- Each month's change in revenue, split into volume, price and range; worked in cents.
WITH sales AS (
    SELECT *, quantity * unit_price AS amount, strftime(order_date, '%Y-%m') AS month
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE status = 'completed'
),
sold AS (
    SELECT month, product_id, (100 * sum(amount))::HUGEINT AS cents, sum(quantity) AS units FROM sales GROUP BY ALL
),
months AS (
    SELECT month, lag(month) OVER (ORDER BY month) AS earlier FROM sold GROUP BY month QUALIFY earlier IS NOT NULL
),
compared AS (
    SELECT months.month, product_id,
           sum(if(sold.month = earlier, cents, 0)) AS r0, sum(if(sold.month = earlier, units, 0)) AS u0,
           sum(if(sold.month = earlier, 0, cents)) AS r1, sum(if(sold.month = earlier, 0, units)) AS u1
    FROM months JOIN sold ON sold.month IN (months.month, earlier) GROUP BY ALL
),
split AS (
    SELECT month, r1 - r0 AS change, u0 > 0 AND u1 > 0 AS kept,
           if(kept, sign((u1 - u0) * r0) * ((2 * abs((u1 - u0) * r0) + u0) // (2 * u0)), 0) AS volume
    FROM compared
)
SELECT month, sum(change) / 100 AS revenue_change, sum(volume) / 100 AS volume_effect,
       sum(if(kept, change - volume, 0)) / 100 AS price_effect, sum(if(kept, 0, change)) / 100 AS range_effect
FROM split GROUP BY ALL ORDER BY ALL
