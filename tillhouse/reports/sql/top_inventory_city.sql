SELECT year, month, city, sum(on_hand)::BIGINT AS total_inventory
FROM stock_facts GROUP BY year, month, city
QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY total_inventory DESC, city) = 1
ORDER BY year, month
