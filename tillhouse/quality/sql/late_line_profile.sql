SELECT year(order_date)::INT AS year, date_diff('month', order_date, created_at::DATE)::INT AS months_late,
       count(*) AS line_count, sum(quantity * unit_price::DECIMAL(28, 2)) AS total_sales
FROM (SELECT DISTINCT * FROM order_lines) JOIN order_headers USING (order_code)
GROUP BY ALL
