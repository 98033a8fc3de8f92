SELECT year, month, day, store_code, city, sum(on_hand)::BIGINT AS total_inventory
FROM stock_facts WHERE year = 2024 AND month = 3 GROUP BY year, month, day, store_code, city
QUALIFY row_number() OVER (PARTITION BY day ORDER BY total_inventory DESC, store_code) = 1
ORDER BY day
