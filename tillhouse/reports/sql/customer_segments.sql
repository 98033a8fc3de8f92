SELECT customer_code, customer_name, customer_type
FROM customers JOIN subtypes USING (customer_code) ORDER BY customer_type, customer_code
