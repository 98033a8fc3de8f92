WITH loaded AS (
    SELECT *, CASE WHEN created_at < TIMESTAMP '2024-07-01' THEN 1 ELSE 2 END AS load_no FROM products
),
keyed AS (
    SELECT *, row_number() OVER (ORDER BY load_no, product_code) AS product_key FROM loaded
)
SELECT product_code, product_key, CASE WHEN load_no = 1 THEN product_key END AS earlier_key, load_no,
       product_description, size, weight, list_price
FROM keyed
