SELECT year, month, day, city, store_code, product_code, on_hand::BIGINT AS total_inventory FROM stock_facts
