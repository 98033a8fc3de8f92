SELECT year, month, store_code, city, sum(on_hand)::BIGINT AS total_inventory
FROM stock_facts GROUP BY year, month, store_code, city
QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY total_inventory DESC, store_code) = 1
ORDER BY year, month
