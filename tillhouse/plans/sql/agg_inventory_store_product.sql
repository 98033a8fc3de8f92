SELECT store_code, product_code, total_inventory FROM stock_totals
