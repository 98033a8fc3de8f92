WITH month_ends AS (
    SELECT DISTINCT last_day(unnest(generate_series(min(counted_on), max(counted_on), INTERVAL 1 DAY))) AS month_end
    FROM stock_facts
),
closing AS (
    SELECT city_code, month_end, arg_max(on_hand, counted_on) FILTER (counted_on <= month_end) AS on_hand
    FROM stock_facts, month_ends GROUP BY city_code, store_code, product_code, month_end
)
SELECT city_code, year(month_end)::INT AS year, month(month_end)::INT AS month,
       coalesce(sum(on_hand), 0)::BIGINT AS closing_units, count(on_hand) AS pairs_counted,
       count(*) FILTER (on_hand = 0) AS pairs_sold_out
FROM closing GROUP BY ALL
