SELECT year, month, day, product_code, product_description, sum(quantity)::BIGINT AS total_quantity,
       sum(amount) AS total_sales, strftime(order_date, '%Y-%m') AS period_month
FROM sales GROUP BY ALL
