WITH held AS (
    SELECT city_code, product_code, sum(on_hand) AS units FROM latest_stock GROUP BY ALL
),
sold AS (
    SELECT city_code, product_code, sum(quantity) AS units
    FROM city_sales WHERE order_date > (SELECT max(order_date) - 90 FROM order_headers) GROUP BY ALL
)
SELECT city_code, product_code, coalesce(held.units, 0)::BIGINT AS current_units,
       coalesce(sold.units, 0)::BIGINT AS recent_quantity, (90 * current_units)::DOUBLE / sold.units AS cover_days
FROM held FULL JOIN sold USING (city_code, product_code)
