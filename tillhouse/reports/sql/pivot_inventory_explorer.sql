WITH cells AS (
    SELECT product_description AS row_label, city AS column_label, sum(on_hand)::BIGINT AS total
    FROM stock_facts GROUP BY ALL
)
SELECT row_label, column_label, dense_rank() OVER (ORDER BY row_label) AS row_no,
       dense_rank() OVER (ORDER BY column_label) AS column_no, coalesce(total, 0) AS total_inventory
FROM (SELECT DISTINCT row_label FROM cells)
CROSS JOIN (SELECT DISTINCT column_label FROM cells)
LEFT JOIN cells USING (row_label, column_label)
