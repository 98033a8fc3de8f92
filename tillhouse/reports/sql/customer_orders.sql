SELECT order_code, customer_code, customer_name, order_date FROM sales ORDER BY customer_code, order_date, order_code
