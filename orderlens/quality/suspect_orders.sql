-- Orders with an issue. Double submissions are found by comparing whole lists of lines.
WITH contents AS (
    SELECT order_id, list_sort(list((product_id, quantity, line.unit_price))) AS content,
           sum(quantity * line.unit_price) AS amount, count(category) < count(*) AS unknown_product,
           count(DISTINCT product_id) < count(*) AS repeated, min(least(quantity, line.unit_price)) <= 0 AS non_positive
    FROM shop_order_items AS line LEFT JOIN shop_products USING (product_id) GROUP BY 1
),
judged AS (
    SELECT order_id, coalesce(amount, 0)::DOUBLE AS amount, [
               if(signup_date IS NULL, 'unknown_customer', NULL), if(order_date < signup_date, 'before_signup', NULL),
               if(content IS NULL, 'no_lines', NULL), if(unknown_product, 'unknown_product', NULL),
               if(repeated, 'repeated_product', NULL), if(non_positive, 'non_positive_line', NULL),
               if(content IS NOT NULL AND order_id > min(order_id) OVER alike, 'double_submit', NULL)
           ] AS issues
    FROM shop_orders LEFT JOIN shop_customers USING (customer_id) LEFT JOIN contents USING (order_id)
    WINDOW alike AS (PARTITION BY customer_id, order_date, content)
)
FROM (SELECT order_id, unnest(issues) AS issue, amount FROM judged) WHERE issue IS NOT NULL
