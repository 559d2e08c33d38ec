-- Repeat rates of discounted first orders against those of matched full-price ones.
WITH firsts AS (
    FROM shop_orders QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) = 1
),
priced AS (
    SELECT order_id, sum(quantity * line.unit_price) AS paid, sum(quantity * p.unit_price) AS listed,
           first(category ORDER BY quantity * p.unit_price DESC, category DESC) AS category
    FROM shop_order_items AS line JOIN shop_products AS p USING (product_id) GROUP BY 1
),
described AS (
    SELECT (date_trunc('quarter', order_date), state, category, floor(log2(listed) / 2)) AS stratum,
           CASE WHEN paid <= 0.8 * listed THEN '20% or more' WHEN paid <= 0.9 * listed THEN '10% to 20%'
                WHEN paid <= 0.98 * listed THEN '2% to 10%' END AS discount_band,
           EXISTS (
               FROM shop_orders AS later
               WHERE later.customer_id = firsts.customer_id AND later.order_date - firsts.order_date BETWEEN 1 AND 90
           )::INT AS repeated,
           count(*) OVER (PARTITION BY stratum, discount_band) AS alike
    FROM firsts JOIN priced USING (order_id) JOIN shop_customers USING (customer_id)
    WHERE status = 'completed' AND paid > 0 AND listed > 0
      AND order_date <= (SELECT max(order_date) FROM shop_orders) - 90
),
full_price AS (
    SELECT stratum, count(*) AS peers, avg(repeated) AS peer_rate FROM described WHERE discount_band IS NULL GROUP BY 1
),
bands AS (
    SELECT discount_band, count(*) AS customers, count(peers) AS matched,
           avg(repeated) - (SELECT avg(repeated) FROM described WHERE discount_band IS NULL) AS raw,
           avg(repeated) FILTER (peers > 0) AS own, avg(peer_rate) AS peer,
           1.96 * sqrt(own * (1 - own) * matched + peer * (1 - peer) * sum(alike / peers)) / matched AS margin
    FROM described LEFT JOIN full_price USING (stratum) WHERE discount_band IS NOT NULL GROUP BY 1
)
SELECT discount_band, customers, matched, round(raw, 6) AS raw_difference, round(own, 6) AS repeat_rate,
       round(peer, 6) AS peer_repeat_rate, round(own - peer, 6) AS effect,
       round(own - peer - margin, 6) AS effect_low, round(own - peer + margin, 6) AS effect_high
FROM bands
