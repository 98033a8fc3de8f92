WITH days_won AS (
    SELECT year, month, city, sum(on_hand) AS units
    FROM stock_facts GROUP BY year, month, counted_on, city
    QUALIFY row_number() OVER (PARTITION BY counted_on ORDER BY units DESC, city) = 1
)
SELECT year, month, city, sum(units)::BIGINT AS total_inventory
FROM days_won WHERE year = 2024 GROUP BY year, month, city
QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY total_inventory DESC, city) = 1
ORDER BY year, month
