WITH periods AS (
    SELECT year, sum(quantity)::BIGINT AS total_quantity, sum(amount) AS total_sales,
           lag(sum(amount)) OVER (ORDER BY year) AS previous_period_sales
    FROM city_sales GROUP BY year
)
SELECT *, total_sales - coalesce(previous_period_sales, 0) AS sales_change,
       round((((sales_change * 100)::HUGEINT * 100000) // nullif((previous_period_sales * 100)::HUGEINT, 0))
             ::DECIMAL(34, 0) * 0.001, 2)::DECIMAL(38, 2) AS sales_change_pct
FROM periods ORDER BY year
