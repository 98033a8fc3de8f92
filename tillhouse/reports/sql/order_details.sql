SELECT order_code, customer_code, customer_name, product_code, product_description, store_code, city,
       quantity AS ordered_quantity, unit_price AS ordered_price, amount AS total_sales
FROM sales ORDER BY order_code, product_code
