WITH cells (question_id, row_label, column_label, total_inventory) AS (
    SELECT 13, city, product_code, sum(on_hand)::BIGINT FROM stock_facts GROUP BY city, product_code
    UNION ALL
    SELECT 14, store_code, product_code, sum(on_hand)::BIGINT FROM stock_facts GROUP BY store_code, product_code
),
sizes AS (
    SELECT question_id, count(DISTINCT row_label) AS total_rows, count(DISTINCT column_label) AS total_columns
    FROM cells GROUP BY ALL
)
SELECT cells.*, (dense_rank() OVER (PARTITION BY question_id ORDER BY row_label) - 1) // 100 + 1 AS page,
       total_rows, total_columns, (total_rows + 99) // 100 AS total_pages
FROM cells JOIN sizes USING (question_id)
