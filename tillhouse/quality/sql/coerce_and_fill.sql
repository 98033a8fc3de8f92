WITH parsed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(field, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                  AND isfinite(try_cast(field AS DOUBLE))
             THEN try_cast(field AS DOUBLE) ELSE 0 END
        FOR field IN [quantity, unit_price]
    ] AS numbers
    FROM order_intake
)
SELECT intake_id, coalesce(order_code, '') AS order_code, coalesce(customer_code, '') AS customer_code,
       coalesce(product_code, '') AS product_code, numbers[1] AS quantity, numbers[2] AS unit_price
FROM parsed
