SELECT full_date, strftime(full_date, '%Y%m%d')::INT AS date_key, day(full_date)::INT AS day,
       month(full_date)::INT AS month, quarter(full_date)::INT AS quarter, year(full_date)::INT AS year,
       dayofweek(full_date)::INT + 1 AS day_of_week, isodow(full_date) >= 6 AS is_weekend
FROM (
    SELECT order_date AS full_date FROM order_headers SEMI JOIN customers USING (customer_code)
    UNION SELECT counted_on FROM stock_facts
)
