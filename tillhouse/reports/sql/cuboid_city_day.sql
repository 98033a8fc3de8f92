SELECT year, month, day, city, sum(quantity)::BIGINT AS total_quantity, sum(amount) AS total_sales,
       strftime(order_date, '%Y-%m') AS period_month
FROM city_sales GROUP BY city_code, city, order_date, year, month, day
