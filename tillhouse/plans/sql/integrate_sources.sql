WITH known_orders AS (
    FROM order_headers SEMI JOIN customers USING (customer_code)
),
distinct_rows (table_name, copies, is_kept) AS (
    SELECT 'offices', count(*), true FROM offices r GROUP BY r
    UNION ALL SELECT 'products', count(*), true FROM products r GROUP BY r
    UNION ALL SELECT 'customers', count(*), true FROM customers r GROUP BY r
    UNION ALL SELECT 'stores', count(*), bool_and(city_code IN (SELECT city_code FROM offices)) FROM stores r GROUP BY r
    UNION ALL SELECT 'travel_customers', count(*), bool_and(customer_code IN (SELECT customer_code FROM customers))
    FROM travel_customers r GROUP BY r
    UNION ALL SELECT 'postal_customers', count(*), bool_and(customer_code IN (SELECT customer_code FROM customers))
    FROM postal_customers r GROUP BY r
    UNION ALL SELECT 'order_headers', count(*), bool_and(customer_code IN (SELECT customer_code FROM customers))
    FROM order_headers r GROUP BY r
    UNION ALL SELECT 'order_lines', count(*), bool_and(
        order_code IN (SELECT order_code FROM known_orders) AND product_code IN (SELECT product_code FROM products)
    ) FROM order_lines r GROUP BY r
    UNION ALL SELECT 'stock_counts', count(*), bool_and(
        store_code IN (SELECT store_code FROM located_stores) AND product_code IN (SELECT product_code FROM products)
    ) FROM stock_counts r GROUP BY r
    UNION ALL SELECT 'offices', 0, true FROM (SELECT city_code FROM customers EXCEPT SELECT city_code FROM offices)
)
SELECT table_name,
       coalesce(sum(copies), 0)::BIGINT AS rows_read,
       coalesce(sum(copies - 1) FILTER (copies > 0), 0)::BIGINT AS rows_repeated,
       count(*) FILTER (NOT is_kept) AS rows_rejected,
       count(*) FILTER (copies = 0) AS rows_added,
       count(*) FILTER (is_kept) AS rows_written
FROM unnest([
    'offices', 'stores', 'products', 'order_headers', 'order_lines', 'stock_counts',
    'customers', 'travel_customers', 'postal_customers'
]) names (table_name)
LEFT JOIN distinct_rows USING (table_name)
GROUP BY ALL
