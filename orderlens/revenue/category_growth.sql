-- Monthly revenue per category, its share of the month and its growth.
WITH sales AS (
    SELECT *, quantity * unit_price AS amount, strftime(order_date, '%Y-%m') AS month
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE status = 'completed'
),
cells AS (
    SELECT category, month, date_trunc('month', min(order_date)) AS first_day, sum(amount) AS total,
           lag(total) OVER (PARTITION BY category ORDER BY month) AS earlier
    FROM sales JOIN shop_products USING (product_id) GROUP BY category, month
),
months AS (
    SELECT month, sum(amount) AS month_total FROM sales GROUP BY ALL
)
SELECT now.category, now.month, now.total::DOUBLE AS revenue,
       round(1000000 * now.total / nullif(100 * month_total, 0)) / 100 AS pct_of_month,
       round(1000000 * (now.total - now.earlier) / nullif(100 * now.earlier, 0)) / 100 AS pct_vs_prev_month,
       round(1000000 * (now.total - past.total) / nullif(100 * past.total, 0)) / 100 AS pct_vs_prev_year
FROM cells AS now
JOIN months USING (month)
LEFT JOIN cells AS past ON past.category = now.category AND past.first_day = now.first_day - INTERVAL 1 YEAR
