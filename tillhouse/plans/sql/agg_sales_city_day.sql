SELECT city_code, year, month, day, sum(quantity)::BIGINT AS total_quantity, sum(amount) AS total_sales
FROM city_sales GROUP BY ALL
