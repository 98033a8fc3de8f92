WITH days_won AS (
    SELECT year, month, product_code, product_description, sum(quantity) AS units, sum(amount) AS takings
    FROM sales GROUP BY year, month, order_date, product_code, product_description
    QUALIFY row_number() OVER (PARTITION BY order_date ORDER BY units DESC, takings DESC, product_code) = 1
)
SELECT year, month, product_code, product_description, sum(units)::BIGINT AS total_quantity, sum(takings) AS total_sales
FROM days_won WHERE year = 2024 GROUP BY year, month, product_code, product_description
QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY total_quantity DESC, total_sales DESC, product_code) = 1
ORDER BY year, month
