SELECT intake_id, typed.quantity IS NOT NULL AS accepted, sent.order_code, sent.product_code,
       typed.order_date, typed.quantity, typed.unit_price,
       (typed.quantity * typed.unit_price::DECIMAL(28, 2))::DECIMAL(29, 2) AS amount
FROM order_intake sent LEFT JOIN valid_intake typed USING (intake_id)
