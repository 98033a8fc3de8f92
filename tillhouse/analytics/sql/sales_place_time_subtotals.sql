WITH places AS (
    SELECT 'city' AS place_level, state, city_code, order_date, quantity, amount FROM city_sales
    UNION ALL SELECT 'state', state, NULL, order_date, quantity, amount FROM city_sales
    UNION ALL SELECT 'all', NULL, NULL, order_date, quantity, amount FROM city_sales
),
periods AS (
    SELECT *, unnest(['all', 'year', 'quarter', 'month']) AS time_level,
           unnest([
               'all', strftime(order_date, '%Y'), strftime(order_date, '%Y-Q') || quarter(order_date),
               strftime(order_date, '%Y-%m')
           ]) AS period
    FROM places
)
SELECT place_level, state, city_code, time_level, period,
       sum(quantity)::BIGINT AS total_quantity, sum(amount) AS total_sales
FROM periods GROUP BY ALL
