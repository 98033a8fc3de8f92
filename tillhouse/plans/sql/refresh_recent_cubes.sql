WITH loaded AS (
    SELECT *, bool_or(NOT is_early) OVER (PARTITION BY year, month) AS refreshed
    FROM sales JOIN (
        SELECT order_code, product_code, min(created_at) < '2024-12-01' AS is_early FROM order_lines GROUP BY ALL
    ) USING (order_code, product_code)
),
spread AS (
    SELECT 'agg_sales_product_month' AS table_name, product_code AS member_code,
           strftime(order_date, '%Y-%m') AS period, * FROM loaded
    UNION ALL
    SELECT 'agg_sales_city_month', city_code, strftime(order_date, '%Y-%m'), * FROM loaded WHERE store_code IS NOT NULL
    UNION ALL
    SELECT 'agg_sales_city_day', city_code, strftime(order_date, '%Y-%m-%d'), * FROM loaded WHERE store_code IS NOT NULL
)
SELECT table_name, member_code, period, sum(quantity)::BIGINT AS total_quantity, sum(amount) AS total_sales,
       sum(amount) FILTER (is_early) AS earlier_sales, refreshed
FROM spread GROUP BY ALL
