WITH links (table_name, first_column, first_code, has_first, product_code) AS (
    SELECT 'stores', 'city_code', city_code, city_code IN (SELECT city_code FROM offices), NULL FROM stores
    UNION ALL
    SELECT table_name, 'customer_code', customer_code, customer_code IN (SELECT customer_code FROM customers), NULL
    FROM (
        SELECT 'order_headers' AS table_name, customer_code FROM order_headers
        UNION ALL SELECT 'travel_customers', customer_code FROM travel_customers
        UNION ALL SELECT 'postal_customers', customer_code FROM postal_customers
    )
    UNION ALL
    SELECT 'order_lines', 'order_code', order_code,
           order_code IN (SELECT order_code FROM order_headers SEMI JOIN customers USING (customer_code)), product_code
    FROM (SELECT DISTINCT * FROM order_lines)
    UNION ALL
    SELECT 'stock_counts', 'store_code', store_code, store_code IN (SELECT store_code FROM located_stores), product_code
    FROM (SELECT DISTINCT * FROM stock_counts)
)
SELECT table_name, 'unknown ' || if(has_first, 'product_code', first_column) AS reject_reason,
       if(has_first, product_code, first_code) AS unknown_code, count(*) AS row_count
FROM links
WHERE NOT has_first OR (product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM products))
GROUP BY ALL
