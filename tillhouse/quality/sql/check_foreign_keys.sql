WITH orphans (table_name, column_name, missing_value) AS (
    SELECT 'stores', 'city_code', city_code FROM stores ANTI JOIN offices USING (city_code)
    UNION ALL SELECT 'customers', 'city_code', city_code FROM customers ANTI JOIN offices USING (city_code)
    UNION ALL SELECT 'travel_customers', 'customer_code', customer_code
    FROM travel_customers ANTI JOIN customers USING (customer_code)
    UNION ALL SELECT 'postal_customers', 'customer_code', customer_code
    FROM postal_customers ANTI JOIN customers USING (customer_code)
    UNION ALL SELECT 'order_headers', 'customer_code', customer_code
    FROM order_headers ANTI JOIN customers USING (customer_code)
    UNION ALL SELECT 'order_intake', 'customer_code', customer_code
    FROM order_intake ANTI JOIN customers USING (customer_code)
    UNION ALL SELECT 'order_lines', 'product_code', product_code
    FROM order_lines ANTI JOIN products USING (product_code)
    UNION ALL SELECT 'stock_counts', 'product_code', product_code
    FROM stock_counts ANTI JOIN products USING (product_code)
    UNION ALL SELECT 'order_intake', 'product_code', product_code
    FROM order_intake ANTI JOIN products USING (product_code)
    UNION ALL SELECT 'stock_counts', 'store_code', store_code FROM stock_counts ANTI JOIN stores USING (store_code)
    UNION ALL SELECT 'order_lines', 'order_code', order_code FROM order_lines ANTI JOIN order_headers USING (order_code)
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL
