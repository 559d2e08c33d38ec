-- Count and share of orders per status.
SELECT status, count(*) AS order_count, round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS pct_of_all_orders
FROM shop_orders GROUP BY 1 ORDER BY 2 DESC, 1
