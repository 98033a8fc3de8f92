WITH checked (table_name, row_key, has_parents, has_good_values) AS (
    SELECT 'offices', [city_code], true,
           length(city_code) <= 20 AND length(city) <= 200 AND length(office_address) <= 300
           AND length(coalesce(state, '')) <= 100 AND created_at IS NOT NULL
    FROM (SELECT DISTINCT * FROM offices)
    UNION ALL
    SELECT 'stores', [store_code], city_code IN (SELECT city_code FROM offices),
           length(store_code) <= 20 AND length(city_code) <= 20 AND length(coalesce(phone, '')) <= 30
           AND created_at IS NOT NULL
    FROM (SELECT DISTINCT * FROM stores)
    UNION ALL
    SELECT 'products', [product_code], true,
           length(product_code) <= 20 AND length(product_description) <= 300 AND length(coalesce(size, '')) <= 50
           AND list_price IS NOT NULL AND created_at IS NOT NULL
    FROM (SELECT DISTINCT * FROM products)
    UNION ALL
    SELECT 'order_headers', [order_code], customer_code IN (SELECT customer_code FROM customers),
           length(order_code) <= 20 AND length(customer_code) <= 20 AND order_date IS NOT NULL
    FROM (SELECT DISTINCT * FROM order_headers)
    UNION ALL
    SELECT 'order_lines', [order_code, product_code],
           order_code IN (SELECT order_code FROM order_headers) AND product_code IN (SELECT product_code FROM products),
           length(order_code) <= 20 AND length(product_code) <= 20 AND quantity >= 1 AND unit_price >= 0
           AND created_at IS NOT NULL
    FROM (SELECT DISTINCT * FROM order_lines)
    UNION ALL
    SELECT 'stock_counts', [store_code, product_code, created_at::VARCHAR],
           store_code IN (SELECT store_code FROM stores) AND product_code IN (SELECT product_code FROM products),
           length(store_code) <= 20 AND length(product_code) <= 20 AND on_hand >= 0 AND created_at IS NOT NULL
    FROM (SELECT DISTINCT * FROM stock_counts)
    UNION ALL
    SELECT 'customers', [customer_code], true,
           length(customer_code) <= 20 AND length(customer_name) <= 200 AND length(city_code) <= 20
           AND first_order_date IS NOT NULL
    FROM (SELECT DISTINCT * FROM customers)
    UNION ALL
    SELECT 'travel_customers', [customer_code], customer_code IN (SELECT customer_code FROM customers),
           length(customer_code) <= 20 AND length(tour_guide) <= 200 AND created_at IS NOT NULL
    FROM (SELECT DISTINCT * FROM travel_customers)
    UNION ALL
    SELECT 'postal_customers', [customer_code], customer_code IN (SELECT customer_code FROM customers),
           length(customer_code) <= 20 AND length(postal_address) <= 300 AND created_at IS NOT NULL
    FROM (SELECT DISTINCT * FROM postal_customers)
),
counts AS (
    SELECT table_name,
           count(row_key) AS rows_checked,
           count(row_key) - count(DISTINCT row_key) AS key_violations,
           count(row_key) FILTER (NOT has_parents) AS link_violations,
           count(row_key) FILTER (has_good_values IS NOT TRUE) AS value_violations
    FROM unnest([
        'offices', 'stores', 'products', 'order_headers', 'order_lines', 'stock_counts',
        'customers', 'travel_customers', 'postal_customers'
    ]) names (table_name)
    LEFT JOIN checked USING (table_name)
    GROUP BY ALL
)
SELECT *, sum(key_violations + link_violations + value_violations) OVER () = 0 AS published FROM counts
