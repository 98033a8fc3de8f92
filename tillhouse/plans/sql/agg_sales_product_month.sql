SELECT product_code, year, month, sum(quantity)::BIGINT AS total_quantity, sum(amount) AS total_sales
FROM sales GROUP BY ALL
