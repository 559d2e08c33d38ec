-- Spend and share of revenue per tenth of the buyers.
WITH sales AS (
    SELECT *, quantity * unit_price AS amount, strftime(order_date, '%Y-%m') AS month
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE status = 'completed'
),
buyers AS (
    SELECT sum(amount) AS spend, ntile(10) OVER (ORDER BY sum(amount) DESC, customer_id) AS decile
    FROM sales JOIN shop_customers USING (customer_id) GROUP BY customer_id
),
deciles AS (
    SELECT decile, count(*) AS customers, min(spend) AS least, max(spend) AS most, sum(spend) AS total,
           sum(total) OVER (ORDER BY decile) AS so_far, sum(total) OVER () AS overall
    FROM buyers GROUP BY decile
)
SELECT decile, customers, least::DOUBLE AS min_spend, most::DOUBLE AS max_spend, total::DOUBLE AS revenue,
       round(1000000 * total / nullif(100 * overall, 0)) / 100 AS pct_of_revenue,
       round(1000000 * so_far / nullif(100 * overall, 0)) / 100 AS cumulative_pct
FROM deciles ORDER BY 1
