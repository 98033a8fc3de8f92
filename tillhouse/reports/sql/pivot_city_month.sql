WITH cells AS (
    SELECT city AS row_label, strftime(order_date, '%Y-%m') AS column_label, sum(amount) AS total
    FROM city_sales GROUP BY ALL
)
SELECT row_label, column_label, dense_rank() OVER (ORDER BY row_label) AS row_no,
       dense_rank() OVER (ORDER BY column_label) AS column_no, coalesce(total, 0) AS total_sales
FROM (SELECT DISTINCT row_label FROM cells)
CROSS JOIN (SELECT DISTINCT column_label FROM cells)
LEFT JOIN cells USING (row_label, column_label)
