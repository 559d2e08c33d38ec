-- Buyers by their segment 90 days ago and now.
WITH both_views AS (
    SELECT *, max(order_date) OVER (PARTITION BY days_back) AS today
    FROM (SELECT *, unnest([0, 90]) AS days_back FROM shop_orders)
    WHERE order_date <= (SELECT max(order_date) FROM shop_orders) - days_back
),
buyers AS (
    SELECT days_back, customer_id, customer_name, any_value(today) - max(order_date) AS recency_days,
           count(DISTINCT line.order_id) AS frequency, sum(quantity * unit_price) AS spend
    FROM both_views JOIN shop_customers USING (customer_id) LEFT JOIN shop_order_items AS line USING (order_id)
    WHERE status = 'completed' GROUP BY days_back, customer_id, customer_name HAVING frequency > 0
),
scored AS (
    SELECT *, ntile(4) OVER (PARTITION BY days_back ORDER BY -recency_days, customer_id) AS r,
              ntile(4) OVER (PARTITION BY days_back ORDER BY frequency, customer_id) AS f,
              ntile(4) OVER (PARTITION BY days_back ORDER BY spend, customer_id) AS m,
              CASE WHEN least(r, f, m) > 2 THEN 'Champion' WHEN r > 2 AND f <= 2 THEN 'Promising / New'
                   WHEN r = 1 AND f > 2 THEN 'At Risk (was loyal)' WHEN r = 1 AND f = 1 THEN 'Lost'
                   ELSE 'Needs Attention' END AS segment
    FROM buyers
)
SELECT coalesce(past.segment, 'none') AS from_segment, now.segment AS to_segment, count(*) AS customers
FROM (FROM scored WHERE days_back = 0) AS now LEFT JOIN (FROM scored WHERE days_back = 90) AS past USING (customer_id)
GROUP BY 1, 2
