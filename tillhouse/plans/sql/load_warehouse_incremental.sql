WITH loads (load_no) AS (
    VALUES (1), (2), (3)
),
known_customers AS (
    SELECT load_no, customer_code, city_code FROM loads, customers
    UNION SELECT load_no, customer_code, city_code FROM loads, changed_customers WHERE load_no > 1
),
known_stores AS (
    SELECT load_no, store_code FROM loads, reloaded_stores WHERE load_no > 1 OR NOT is_new
),
known_orders AS (
    SELECT DISTINCT load_no, order_code, order_date FROM order_headers JOIN known_customers USING (customer_code)
),
known_counts AS (
    SELECT load_no, store_code, product_code, created_at::DATE::VARCHAR AS counted_on
    FROM stock_counts JOIN known_stores USING (store_code) SEMI JOIN products USING (product_code)
    WHERE load_no > 1 OR created_at < TIMESTAMP '2024-07-01'
),
members (load_no, table_name, member) AS (
    SELECT load_no, 'dim_city', [city_code] FROM loads, offices
    UNION SELECT load_no, 'dim_city', [city_code] FROM known_customers
    UNION SELECT load_no, 'dim_store', [store_code] FROM known_stores
    UNION SELECT load_no, 'dim_product', [product_code] FROM loads, products
    UNION SELECT load_no, 'dim_customer', [customer_code] FROM known_customers
    UNION SELECT load_no, 'dim_date', [order_date::VARCHAR] FROM known_orders
    UNION SELECT load_no, 'dim_date', [counted_on] FROM known_counts
    UNION SELECT load_no, 'fact_inventory', [counted_on, store_code, product_code] FROM known_counts
    UNION SELECT load_no, 'fact_sales', [order_code, product_code]
    FROM order_lines JOIN known_orders USING (order_code) SEMI JOIN products USING (product_code)
    WHERE load_no > 1 OR created_at < TIMESTAMP '2024-07-01'
)
SELECT load_no, table_name,
       count(member) - lag(count(member), 1, 0) OVER (PARTITION BY table_name ORDER BY load_no) AS rows_inserted,
       count(member) AS row_count
FROM loads
CROSS JOIN unnest([
    'dim_city', 'dim_store', 'dim_product', 'dim_customer', 'dim_date', 'fact_sales', 'fact_inventory'
]) names (table_name)
LEFT JOIN members USING (load_no, table_name)
GROUP BY load_no, table_name
