WITH homes AS (
    SELECT 1 AS refresh_no, store_code, city_code AS home FROM located_stores
    UNION ALL SELECT 2, store_code, city_code FROM reloaded_stores
),
written (table_name, refresh_no, cell, units, total_sales) AS (
    SELECT 'agg_sales_city_day', refresh_no, [home, order_date::VARCHAR], sum(quantity), sum(amount)
    FROM sales JOIN homes USING (store_code) GROUP BY ALL
    UNION ALL
    SELECT 'agg_sales_city_month', refresh_no, [home, strftime(order_date, '%Y-%m')], sum(quantity), sum(amount)
    FROM sales JOIN homes USING (store_code) GROUP BY ALL
    UNION ALL
    SELECT 'agg_sales_product_month', 2, [product_code, strftime(order_date, '%Y-%m')], sum(quantity), sum(amount)
    FROM sales GROUP BY ALL
    UNION ALL
    SELECT 'agg_inventory_city_product', refresh_no, [home, product_code], sum(on_hand), NULL
    FROM stock_facts JOIN homes USING (store_code) GROUP BY ALL
    UNION ALL
    SELECT 'agg_inventory_store_product', 2, [store_code, product_code], sum(on_hand), NULL
    FROM stock_facts GROUP BY ALL
),
cells AS (
    FROM written QUALIFY row_number() OVER (PARTITION BY table_name, cell ORDER BY refresh_no DESC) = 1
)
SELECT table_name, count(cell) AS row_count, count(*) FILTER (refresh_no = 1) AS stale_rows,
       sum(units)::BIGINT AS units, sum(total_sales) AS total_sales
FROM unnest([
    'agg_sales_city_day', 'agg_sales_city_month', 'agg_sales_product_month',
    'agg_inventory_store_product', 'agg_inventory_city_product'
]) names (table_name)
LEFT JOIN cells USING (table_name)
GROUP BY ALL
