SELECT year, month, city, sum(quantity)::BIGINT AS total_quantity, sum(amount) AS total_sales
FROM city_sales GROUP BY year, month, city
QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY total_sales DESC, city) = 1
ORDER BY year, month
