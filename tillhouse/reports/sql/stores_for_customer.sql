SELECT DISTINCT customer_code, customer_name, product_code, order_date, stock.store_code, stock.city, phone
FROM sales JOIN stock_totals stock USING (product_code)
ORDER BY customer_code, order_date, product_code, stock.store_code
