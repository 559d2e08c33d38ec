-- Buyers per segment.
WITH buyers AS (
    SELECT customer_id, customer_name, (SELECT max(order_date) FROM shop_orders) - max(order_date) AS recency_days,
           count(DISTINCT line.order_id) AS frequency, sum(quantity * unit_price) AS spend
    FROM shop_orders JOIN shop_customers USING (customer_id) LEFT JOIN shop_order_items AS line USING (order_id)
    WHERE status = 'completed' GROUP BY customer_id, customer_name HAVING frequency > 0
),
scored AS (
    SELECT *, ntile(4) OVER (ORDER BY -recency_days, customer_id) AS r,
              ntile(4) OVER (ORDER BY frequency, customer_id) AS f,
              ntile(4) OVER (ORDER BY spend, customer_id) AS m,
              CASE WHEN least(r, f, m) > 2 THEN 'Champion' WHEN r > 2 AND f <= 2 THEN 'Promising / New'
                   WHEN r = 1 AND f > 2 THEN 'At Risk (was loyal)' WHEN r = 1 AND f = 1 THEN 'Lost'
                   ELSE 'Needs Attention' END AS segment
    FROM buyers
)
SELECT segment, count(*) AS customers FROM scored GROUP BY 1 ORDER BY 2 DESC, 1
