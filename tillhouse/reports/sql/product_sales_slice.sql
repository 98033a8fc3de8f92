SELECT year, month, day, product_code, product_description,
       sum(quantity)::BIGINT AS total_quantity, sum(amount) AS total_sales
FROM sales WHERE product_code = 'P00000001' GROUP BY ALL ORDER BY year, month, day
