SELECT customer_code, row_number() OVER (ORDER BY customer_code) AS customer_key, customer_name, first_order_date,
       city_code, coalesce(city, city_code) AS city, coalesce(customer_type, 'thuong') AS customer_type
FROM customers LEFT JOIN offices USING (city_code) LEFT JOIN subtypes USING (customer_code)
