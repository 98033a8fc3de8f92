WITH days_won AS (
    SELECT year, city, sum(quantity) AS units, sum(amount) AS takings
    FROM city_sales GROUP BY year, order_date, city
    QUALIFY row_number() OVER (PARTITION BY order_date ORDER BY takings DESC, city) = 1
)
SELECT year, city, sum(units)::BIGINT AS total_quantity, sum(takings) AS total_sales
FROM days_won GROUP BY year, city
QUALIFY row_number() OVER (PARTITION BY year ORDER BY total_sales DESC, city) = 1
ORDER BY year
