WITH decided AS (
    SELECT *,
           CASE WHEN EXISTS (
                    FROM order_lines stored
                    WHERE stored.order_code = sent.order_code AND stored.product_code = sent.product_code
                ) THEN 'existing'
                WHEN intake_id > min(intake_id) OVER (PARTITION BY order_code, product_code) THEN 'repeat'
                ELSE 'appended' END AS outcome
    FROM valid_intake sent
),
appended AS (
    SELECT intake_id, order_code, product_code, quantity, unit_price,
           coalesce(created_at, TIMESTAMP '2025-02-01') AS created_at,
           coalesce(stored.order_date, first_value(decided.order_date) OVER same_order) AS order_date,
           coalesce(stored.customer_code, first_value(decided.customer_code) OVER same_order) AS customer_code
    FROM decided LEFT JOIN order_headers stored USING (order_code)
    WHERE outcome = 'appended'
    WINDOW same_order AS (PARTITION BY order_code ORDER BY intake_id)
)
SELECT intake_id, coalesce(outcome, 'rejected') AS outcome, appended.* EXCLUDE (intake_id)
FROM order_intake LEFT JOIN decided USING (intake_id) LEFT JOIN appended USING (intake_id)
