WITH submissions AS (
    SELECT *, (quantity * unit_price::DECIMAL(28, 2))::DECIMAL(29, 2) AS amount FROM valid_intake
    QUALIFY row_number() OVER (PARTITION BY order_code, product_code ORDER BY intake_id DESC) = 1
)
SELECT order_code, product_code, intake_id,
       concat_ws(
           ',',
           if(sent.customer_code != sales.customer_code, 'customer_code', NULL),
           if(sent.order_date != sales.order_date, 'order_date', NULL),
           if(sent.quantity != sales.quantity, 'quantity', NULL),
           if(sent.unit_price != sales.unit_price, 'unit_price', NULL)
       ) AS changed_fields,
       sales.order_date AS stored_date, sent.order_date AS submitted_date,
       sales.amount AS stored_amount, sent.amount AS submitted_amount,
       (sent.amount - sales.amount)::DECIMAL(38, 2) AS amount_change
FROM sales JOIN submissions sent USING (order_code, product_code)
WHERE changed_fields != ''
