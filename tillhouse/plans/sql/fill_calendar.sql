SELECT full_date, strftime(full_date, '%Y%m%d')::INT AS date_key, day(full_date)::INT AS day,
       month(full_date)::INT AS month, quarter(full_date)::INT AS quarter, year(full_date)::INT AS year,
       dayofweek(full_date)::INT + 1 AS day_of_week, isodow(full_date) >= 6 AS is_weekend,
       full_date NOT IN (SELECT order_date FROM order_headers) AS added
FROM (
    SELECT order_date AS full_date FROM order_headers
    UNION SELECT unnest(generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE
)
