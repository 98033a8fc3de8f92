WITH cells AS (
    SELECT year, month, city, product_description AS product, customer_name AS customer,
           sum(quantity)::BIGINT AS total_quantity, sum(amount) AS total_sales
    FROM city_sales
    WHERE city ILIKE '%p_rt%' AND product_description ILIKE '%steel%' AND customer_name ILIKE '%van%jor%'
    GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY year, month, city, product, customer) AS position FROM cells
)
SELECT numbered.*, least(3, total_pages) AS page, 100 AS page_size, total_rows, total_pages
FROM numbered, (SELECT count(*) AS total_rows, (count(*) + 99) // 100 AS total_pages FROM cells)
WHERE (position + 99) // 100 = page
ORDER BY position
