WITH fields AS (
    SELECT intake_id,
           unnest(['order_code', 'customer_code', 'product_code', 'order_date', 'quantity', 'unit_price'])
               AS column_name,
           unnest([order_code, customer_code, product_code, order_date, quantity, unit_price]) AS bad_value
    FROM order_intake
)
SELECT intake_id, column_name,
       CASE WHEN bad_value IS NULL THEN 'missing'
            WHEN column_name = 'order_date' THEN CASE
                WHEN length(bad_value) <> 10 OR try_cast(bad_value AS DATE)::VARCHAR IS DISTINCT FROM bad_value
                THEN 'format' END
            WHEN column_name = 'quantity' THEN CASE
                WHEN NOT regexp_full_match(bad_value, '-?[0-9]{1,9}') THEN 'format'
                WHEN regexp_full_match(bad_value, '-.*|0+') THEN 'range' END
            WHEN column_name = 'unit_price' THEN CASE
                WHEN NOT regexp_full_match(bad_value, '-?[0-9]{1,16}([.][0-9]{1,2})?') THEN 'format'
                WHEN starts_with(bad_value, '-') THEN 'range' END
            WHEN length(bad_value) NOT BETWEEN 1 AND 20 THEN 'length' END AS rule,
       bad_value
FROM fields WHERE rule IS NOT NULL
