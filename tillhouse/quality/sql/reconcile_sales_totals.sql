WITH raw_lines AS (
    SELECT order_code, product_code, quantity * unit_price::DECIMAL(28, 2) AS value,
           row_number() OVER (PARTITION BY order_code, product_code) > 1 AS is_copy
    FROM order_lines
),
fates AS (
    SELECT coalesce(strftime(order_headers.order_date, '%Y-%m'), 'unknown') AS period_month, value,
           CASE WHEN is_copy THEN 'repeated' WHEN amount IS NULL THEN 'rejected'
                WHEN store_code IS NULL THEN 'storeless' ELSE 'city' END AS fate
    FROM raw_lines LEFT JOIN order_headers USING (order_code) LEFT JOIN sales USING (order_code, product_code)
)
SELECT period_month, sum(value) AS source_sales,
       coalesce(sum(value) FILTER (fate = 'repeated'), 0) AS repeated_sales,
       coalesce(sum(value) FILTER (fate = 'rejected'), 0) AS rejected_sales,
       coalesce(sum(value) FILTER (fate IN ('storeless', 'city')), 0) AS product_cube_sales,
       coalesce(sum(value) FILTER (fate = 'storeless'), 0) AS storeless_sales,
       coalesce(sum(value) FILTER (fate = 'city'), 0) AS city_cube_sales
FROM fates GROUP BY ALL
