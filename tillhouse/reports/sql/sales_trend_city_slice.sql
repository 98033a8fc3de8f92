SELECT year, month, day, sum(quantity)::BIGINT AS total_quantity, sum(amount) AS total_sales
FROM city_sales WHERE regexp_matches(city, '^port|đèo', 'i') GROUP BY ALL ORDER BY year, month, day
