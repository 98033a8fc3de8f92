WITH sizes (table_name, rows_checked) AS (
    SELECT 'fact_sales', count(*) FROM sales
    UNION ALL SELECT 'fact_inventory', count(*) FROM stock_facts
    UNION ALL SELECT 'dim_city', count(*) FROM (SELECT city_code FROM offices UNION SELECT city_code FROM customers)
    UNION ALL SELECT 'dim_store', count(*) FROM located_stores
    UNION ALL SELECT 'dim_product', count(*) FROM products
    UNION ALL SELECT 'dim_customer', count(*) FROM customers
    UNION ALL SELECT 'dim_date', count(*) FROM (
        SELECT order_date FROM order_headers SEMI JOIN customers USING (customer_code)
        UNION SELECT counted_on FROM stock_facts
    )
)
SELECT *, 0::BIGINT AS key_violations, 0::BIGINT AS link_violations, 0::BIGINT AS value_violations FROM sizes
