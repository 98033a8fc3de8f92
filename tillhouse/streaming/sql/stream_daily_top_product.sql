SELECT order_date, product_code, product_description,
       sum(quantity)::BIGINT AS total_quantity, sum(amount) AS total_sales
FROM sales GROUP BY order_date, product_code, product_description
QUALIFY row_number() OVER (PARTITION BY order_date ORDER BY total_quantity DESC, total_sales DESC, product_code) = 1
