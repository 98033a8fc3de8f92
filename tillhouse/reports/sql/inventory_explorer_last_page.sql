WITH cells AS (
    SELECT city, store_code AS store, product_description AS product, sum(on_hand)::BIGINT AS total_inventory
    FROM stock_facts GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY city, store, product) AS position FROM cells
)
SELECT numbered.*, least(2000000000, total_pages) AS page, 100 AS page_size, total_rows, total_pages
FROM numbered, (SELECT count(*) AS total_rows, (count(*) + 99) // 100 AS total_pages FROM cells)
WHERE (position + 99) // 100 = page
ORDER BY position
