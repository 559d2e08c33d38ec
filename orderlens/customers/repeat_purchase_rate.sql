-- The share of ordering customers with more than one order.
SELECT count(*) AS total_customers, sum(came_back::INT)::BIGINT AS repeat_customers,
       round(10000 * repeat_customers / total_customers) / 100 AS repeat_rate_pct
FROM (SELECT count(*) > 1 AS came_back FROM shop_orders GROUP BY customer_id)
