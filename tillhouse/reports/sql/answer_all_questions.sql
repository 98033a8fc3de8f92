WITH sourcing AS (
    SELECT customer_code, product_code, order_date, stock_totals.store_code
    FROM sales JOIN stock_totals USING (product_code)
),
sizes (question_id, total_rows) AS (
    SELECT unnest([1, 7]), count(*) FROM stock_totals
    UNION ALL SELECT unnest([2, 8]), count(*) FROM sales
    UNION ALL SELECT 3, count(*) FROM (SELECT DISTINCT * FROM sourcing)
    UNION ALL SELECT 4, count(*) FROM stock_totals WHERE total_inventory >= 0
    UNION ALL SELECT 5, count(*) FROM sourcing
    UNION ALL SELECT 6, count(*) FROM customers
    UNION ALL SELECT 9, count(*) FROM customers JOIN subtypes USING (customer_code)
    UNION ALL SELECT unnest([10, 11]), count(DISTINCT year) FROM city_sales
    UNION ALL SELECT 12, count(DISTINCT year) FROM sales
    UNION ALL SELECT unnest([13, 14]), count(DISTINCT year) FROM stock_facts
)
SELECT question_id, total_rows, greatest(1, (total_rows + 99) // 100) AS total_pages,
       least(total_rows, 100)::INT AS page_rows
FROM sizes
