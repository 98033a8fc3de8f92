WITH RECURSIVE occurrences (order_code, product_codes) AS (
    SELECT order_code, [product_code] FROM sales QUALIFY count(*) OVER (PARTITION BY product_code) >= 20
    UNION ALL
    SELECT order_code, list_append(product_codes, product_code)
    FROM occurrences JOIN sales USING (order_code)
    WHERE product_code > product_codes[-1]
    QUALIFY count(*) OVER (PARTITION BY product_codes, product_code) >= 20
)
SELECT product_codes, len(product_codes)::INT AS set_size, count(*) AS order_count
FROM occurrences WHERE len(product_codes) > 1 GROUP BY ALL
