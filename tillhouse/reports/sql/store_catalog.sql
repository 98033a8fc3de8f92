SELECT store_code, city, state, phone, product_description, size, weight, list_price
FROM stock_totals ORDER BY store_code, product_description, product_code
