WITH keyed (table_name, key_1, key_2, key_3, payload) AS (
    SELECT 'order_lines', order_code, product_code, '', [quantity::VARCHAR, unit_price::VARCHAR] FROM order_lines
    UNION ALL SELECT 'order_intake', order_code, product_code, '', [quantity, unit_price] FROM order_intake
    UNION ALL SELECT 'stock_counts', store_code, product_code, strftime(created_at, '%Y-%m-%d'), [on_hand::VARCHAR]
    FROM stock_counts
)
SELECT table_name, key_1, key_2, key_3, count(*) AS row_count, count(DISTINCT payload) AS versions
FROM keyed WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL AND key_3 IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
