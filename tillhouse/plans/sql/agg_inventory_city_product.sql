SELECT city_code, product_code, sum(on_hand)::BIGINT AS total_inventory FROM stock_facts GROUP BY ALL
