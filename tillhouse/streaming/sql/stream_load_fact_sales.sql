SELECT order_code, product_code, customer_code, strftime(order_date, '%Y%m%d')::INT AS date_key, store_code,
       quantity, unit_price, amount
FROM sales
