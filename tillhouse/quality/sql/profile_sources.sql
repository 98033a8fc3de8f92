WITH all_rows AS (
    SELECT 'offices' AS table_name, COLUMNS(*)::VARCHAR FROM offices
    UNION ALL BY NAME SELECT 'stores' AS table_name, COLUMNS(*)::VARCHAR FROM stores
    UNION ALL BY NAME SELECT 'products' AS table_name, COLUMNS(*)::VARCHAR FROM products
    UNION ALL BY NAME SELECT 'order_headers' AS table_name, COLUMNS(*)::VARCHAR FROM order_headers
    UNION ALL BY NAME SELECT 'order_lines' AS table_name, COLUMNS(*)::VARCHAR FROM order_lines
    UNION ALL BY NAME SELECT 'stock_counts' AS table_name, COLUMNS(*)::VARCHAR FROM stock_counts
    UNION ALL BY NAME SELECT 'customers' AS table_name, COLUMNS(*)::VARCHAR FROM customers
    UNION ALL BY NAME SELECT 'travel_customers' AS table_name, COLUMNS(*)::VARCHAR FROM travel_customers
    UNION ALL BY NAME SELECT 'postal_customers' AS table_name, COLUMNS(*)::VARCHAR FROM postal_customers
),
declared AS (
    SELECT table_name, column_name,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(data_type) END AS data_type,
           (SELECT count(*) FROM all_rows WHERE all_rows.table_name = columns.table_name) AS row_count
    FROM information_schema.columns
    WHERE table_name IN (
        'offices', 'stores', 'products', 'order_headers', 'order_lines', 'stock_counts',
        'customers', 'travel_customers', 'postal_customers'
    )
)
SELECT table_name, column_name, data_type, row_count, row_count - count(cell) AS null_count,
       coalesce(sum(CASE data_type
           WHEN 'string' THEN strlen(cell)
           WHEN 'date' THEN try_cast(cell AS DATE) - DATE '1970-01-01'
           WHEN 'timestamp_ntz' THEN epoch_us(try_cast(cell AS TIMESTAMP))
           ELSE try_cast(cell AS DECIMAL(18, 2))
       END), 0) AS control_total
FROM declared
LEFT JOIN (UNPIVOT all_rows ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE cell)
    USING (table_name, column_name)
GROUP BY table_name, column_name, data_type, row_count
