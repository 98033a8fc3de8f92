SELECT strftime(counted_on, '%Y%m%d')::INT AS date_key, store_code, product_code, on_hand FROM stock_facts
