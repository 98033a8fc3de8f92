SELECT order_code, stock.store_code, stock.city, phone, line_count
FROM (SELECT *, count(*) OVER (PARTITION BY order_code) AS line_count FROM sales)
JOIN latest_stock stock USING (product_code)
WHERE on_hand >= quantity
GROUP BY ALL HAVING count(*) = line_count
