SELECT office_address AS representative_office_address, city, state, store_code, product_code, product_description,
       total_inventory
FROM stock_totals WHERE total_inventory >= 100
ORDER BY total_inventory DESC, store_code, product_code
