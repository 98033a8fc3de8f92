SELECT customer_code, first_order_date, min(order_date) AS earliest_order_date,
       (first_order_date - min(order_date))::INT AS days_off
FROM customers JOIN order_headers USING (customer_code)
WHERE order_date < first_order_date
GROUP BY customer_code, first_order_date
