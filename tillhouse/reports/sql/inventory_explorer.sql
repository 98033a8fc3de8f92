SELECT city, store_code AS store, product_description AS product, sum(on_hand)::BIGINT AS total_inventory
FROM stock_facts GROUP BY ALL ORDER BY city, store, product
