WITH per_store AS (
    SELECT order_code, sale.product_code, arg_max(on_hand, counted_on) AS on_hand
    FROM city_sales sale
    JOIN stock_facts stock
      ON stock.city_code = sale.city_code AND stock.product_code = sale.product_code AND counted_on <= order_date
    GROUP BY order_code, sale.product_code, stock.store_code
),
per_sale AS (
    SELECT order_code, product_code, sum(on_hand) AS local_stock FROM per_store GROUP BY ALL
)
SELECT city_code, year, month, count(*) AS line_count,
       count(*) FILTER (local_stock >= quantity) AS covered_lines,
       count(*) FILTER (local_stock < quantity) AS short_lines,
       count(*) FILTER (local_stock IS NULL) AS uncounted_lines
FROM city_sales LEFT JOIN per_sale USING (order_code, product_code) GROUP BY ALL
