SELECT customer_code, customer_name, coalesce(city, city_code) AS city, state
FROM customers LEFT JOIN offices USING (city_code) ORDER BY customer_code
