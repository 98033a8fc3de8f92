SELECT city, product_code, product_description, store_code, total_inventory
FROM stock_totals WHERE city ILIKE '%p_rt%' ORDER BY city, product_code, store_code
