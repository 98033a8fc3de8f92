SELECT year, month, product_code, product_description,
       sum(quantity)::BIGINT AS total_quantity, sum(amount) AS total_sales
FROM sales GROUP BY year, month, product_code, product_description
QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY total_quantity DESC, total_sales DESC, product_code) = 1
ORDER BY year, month
