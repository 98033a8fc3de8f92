SELECT DISTINCT order_code, product_code, order_date, customer_code, quantity, unit_price
FROM order_lines JOIN order_headers USING (order_code)
WHERE NOT starts_with(order_code, 'IMP-')
UNION ALL
SELECT order_code, product_code, first_value(order_date) OVER same_order, first_value(customer_code) OVER same_order,
       quantity, unit_price
FROM valid_intake
WHERE starts_with(order_code, 'IMP-')
WINDOW same_order AS (PARTITION BY order_code ORDER BY intake_id DESC)
QUALIFY intake_id = max(intake_id) OVER (PARTITION BY order_code, product_code)
