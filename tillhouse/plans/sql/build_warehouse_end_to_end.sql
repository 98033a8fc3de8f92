WITH contents (table_name, units, total_sales) AS (
    SELECT 'fact_sales', quantity, amount FROM sales
    UNION ALL SELECT 'fact_inventory', on_hand, NULL FROM stock_facts
    UNION ALL SELECT 'dim_city', NULL, NULL FROM (SELECT city_code FROM offices UNION SELECT city_code FROM customers)
    UNION ALL SELECT 'dim_store', NULL, NULL FROM located_stores
    UNION ALL SELECT 'dim_product', NULL, NULL FROM products
    UNION ALL SELECT 'dim_customer', NULL, NULL FROM customers
    UNION ALL SELECT 'dim_date', NULL, NULL FROM (
        SELECT order_date FROM order_headers SEMI JOIN customers USING (customer_code)
        UNION SELECT counted_on FROM stock_facts
    )
    UNION ALL SELECT 'agg_sales_city_day', sum(quantity), sum(amount) FROM city_sales GROUP BY city_code, order_date
    UNION ALL SELECT 'agg_sales_city_month', sum(quantity), sum(amount) FROM city_sales GROUP BY city_code, year, month
    UNION ALL SELECT 'agg_sales_product_month', sum(quantity), sum(amount) FROM sales GROUP BY product_code, year, month
    UNION ALL SELECT 'agg_inventory_store_product', sum(on_hand), NULL
    FROM stock_facts GROUP BY store_code, product_code
    UNION ALL SELECT 'agg_inventory_city_product', sum(on_hand), NULL FROM stock_facts GROUP BY city_code, product_code
)
SELECT table_name, count(contents.table_name) AS row_count, sum(units)::BIGINT AS units, sum(total_sales) AS total_sales
FROM unnest([
    'dim_city', 'dim_store', 'dim_product', 'dim_customer', 'dim_date', 'fact_sales', 'fact_inventory',
    'agg_sales_city_day', 'agg_sales_city_month', 'agg_sales_product_month',
    'agg_inventory_store_product', 'agg_inventory_city_product'
]) names (table_name)
LEFT JOIN contents USING (table_name)
GROUP BY ALL
