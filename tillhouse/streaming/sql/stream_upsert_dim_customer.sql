SELECT customer_code, row_number() OVER (ORDER BY is_new, customer_code) AS customer_key, customer_name, city_code,
       coalesce(city, city_code) AS city, first_order_date, coalesce(customer_type, 'thuong') AS customer_type,
       last_change_id
FROM changed_customers LEFT JOIN offices USING (city_code) LEFT JOIN subtypes USING (customer_code)
