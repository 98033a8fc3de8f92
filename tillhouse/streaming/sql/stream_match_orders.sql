SELECT order_code, product_code,
       CASE WHEN order_date IS NULL THEN 'no_order'
            WHEN customer_code NOT IN (SELECT customer_code FROM changed_customers) THEN 'no_customer'
            WHEN product_code NOT IN (SELECT product_code FROM products) THEN 'no_product'
            ELSE 'loaded' END AS status,
       customer_code, strftime(order_date, '%Y%m%d')::INT AS date_key, quantity, unit_price,
       (quantity * unit_price::DECIMAL(28, 2))::DECIMAL(29, 2) AS amount
FROM (SELECT DISTINCT order_code, product_code, quantity, unit_price FROM order_lines)
LEFT JOIN (SELECT DISTINCT * FROM order_headers) USING (order_code)
