WITH cells AS (
    SELECT product_code, year, count(*) AS line_count, count(*) FILTER (unit_price < list_price) AS discounted_lines,
           sum(amount) AS total_sales, sum(quantity * list_price::DECIMAL(28, 2)) AS list_value
    FROM sales GROUP BY ALL
)
SELECT *,
       round(((((list_value - total_sales) * 100)::HUGEINT * 100000) // nullif((list_value * 100)::HUGEINT, 0))
             ::DECIMAL(34, 0) * 0.001, 2)::DECIMAL(38, 2) AS discount_pct
FROM cells
