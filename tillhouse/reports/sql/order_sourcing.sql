SELECT order_code, customer_code, customer_name, product_code, sales.product_description,
       stock.store_code, stock.city, total_inventory AS inventory_available
FROM sales JOIN stock_totals stock USING (product_code)
ORDER BY order_code, product_code, stock.store_code
