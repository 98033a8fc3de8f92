WITH first_load AS (
    SELECT order_code, product_code, customer_code, order_date, store_code, quantity, unit_price, 1 AS load_no
    FROM sales
    SEMI JOIN (FROM order_lines WHERE created_at < TIMESTAMP '2024-07-01') USING (order_code, product_code)
),
first_stores AS (
    SELECT city_code, first(store_code ORDER BY is_new, store_code) AS store_code FROM reloaded_stores GROUP BY ALL
),
second_load AS (
    SELECT DISTINCT order_code, product_code, customer_code, order_date, store_code, quantity, unit_price, 2
    FROM (FROM order_lines ANTI JOIN first_load USING (order_code, product_code))
    JOIN products USING (product_code)
    JOIN order_headers USING (order_code)
    JOIN changed_customers USING (customer_code)
    LEFT JOIN first_stores USING (city_code)
)
SELECT order_code, product_code, customer_code, strftime(order_date, '%Y%m%d')::INT AS date_key, store_code,
       quantity, unit_price, (quantity * unit_price::DECIMAL(28, 2))::DECIMAL(29, 2) AS amount, load_no
FROM (FROM first_load UNION ALL FROM second_load)
