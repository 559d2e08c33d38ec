-- Daily revenue per category against the 28 days before.
WITH sales AS (
    SELECT *, quantity * unit_price AS amount, strftime(order_date, '%Y-%m') AS month
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE status = 'completed'
),
days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day FROM shop_orders
),
daily AS (
    SELECT category, order_date AS day, sum(amount) AS amount
    FROM sales JOIN shop_products USING (product_id) GROUP BY ALL
),
series AS (
    SELECT category, day, coalesce(amount, 0)::DOUBLE AS revenue
    FROM (SELECT category, unnest((SELECT list(day) FROM days)) AS day FROM daily GROUP BY category)
    LEFT JOIN daily USING (category, day)
)
SELECT category, day AS sales_date, revenue, avg(revenue) OVER week AS mean_7d,
       CASE WHEN count(*) OVER baseline = 28 AND count(DISTINCT revenue) OVER baseline > 1
            THEN round((revenue - avg(revenue) OVER baseline) / stddev_samp(revenue) OVER baseline, 4) END AS z_score,
       coalesce(abs(z_score) > 3, false) AS is_outlier
FROM series
WINDOW week AS (PARTITION BY category ORDER BY day ROWS 6 PRECEDING),
       baseline AS (PARTITION BY category ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
