-- Each customer's places as consecutive periods.
WITH valid_customers AS (
    SELECT * REPLACE (try_cast(signup_date AS DATE) AS signup_date) FROM customer_feed
    WHERE COLUMNS(*) IS NOT NULL AND strftime(try_cast(signup_date AS DATE), '%Y-%m-%d') = signup_date
      AND signup_date LIKE '____-__-__' AND signup_date >= '0001'
),
versions AS (
    SELECT customer_id, city, state, changed_at FROM valid_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY record_id DESC) = 1
    UNION ALL
    SELECT customer_id, city, state, NULL FROM shop_customers
),
moves AS (
    FROM versions
    QUALIFY [city, state] IS DISTINCT FROM
            lag([city, state]) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
)
SELECT customer_id, row_number() OVER in_time AS period_no, city, state,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM moves WINDOW in_time AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
