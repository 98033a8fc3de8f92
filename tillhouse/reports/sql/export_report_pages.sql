SELECT store_code, product_code, total_inventory,
       (row_number() OVER ranking + 199) // 200 AS page,
       ((row_number() OVER ranking - 1) % 200 + 1)::INT AS row_in_page,
       count(*) OVER () AS total_rows,
       (count(*) OVER () + 199) // 200 AS total_pages
FROM stock_totals
WINDOW ranking AS (ORDER BY total_inventory DESC, store_code, product_code)
ORDER BY page, row_in_page
