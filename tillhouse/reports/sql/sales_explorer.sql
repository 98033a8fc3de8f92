SELECT year, city, product_description AS product, customer_name AS customer,
       sum(quantity)::BIGINT AS total_quantity, sum(amount) AS total_sales
FROM city_sales GROUP BY ALL ORDER BY year, city, product, customer
