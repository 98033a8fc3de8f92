WITH homes AS (
    SELECT store_code, city_code AS home FROM reloaded_stores
),
cells (table_name, units, total_sales) AS (
    SELECT 'agg_sales_city_day', sum(quantity), sum(amount)
    FROM sales JOIN homes USING (store_code) GROUP BY home, order_date
    UNION ALL
    SELECT 'agg_sales_city_month', sum(quantity), sum(amount)
    FROM sales JOIN homes USING (store_code) GROUP BY home, year, month
    UNION ALL
    SELECT 'agg_sales_product_month', sum(quantity), sum(amount) FROM sales GROUP BY product_code, year, month
    UNION ALL
    SELECT 'agg_inventory_city_product', sum(on_hand), NULL
    FROM stock_facts JOIN homes USING (store_code) GROUP BY home, product_code
    UNION ALL
    SELECT 'agg_inventory_store_product', sum(on_hand), NULL FROM stock_facts GROUP BY store_code, product_code
)
SELECT table_name, count(units) AS row_count, sum(units)::BIGINT AS units, sum(total_sales) AS total_sales
FROM unnest([
    'agg_sales_city_day', 'agg_sales_city_month', 'agg_sales_product_month',
    'agg_inventory_store_product', 'agg_inventory_city_product'
]) names (table_name)
LEFT JOIN cells USING (table_name)
GROUP BY ALL
