WITH states AS (
    SELECT *, (customer_name, city_code, first_order_date) AS state
    FROM (FROM customers UNION ALL BY NAME SELECT DISTINCT * FROM customer_changes)
),
versions AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_code ORDER BY change_id NULLS FIRST)
)
SELECT customer_code, (row_number() OVER own)::INT AS version_no, customer_name, city_code, first_order_date,
       change_id, changed_at AS valid_from, lead(changed_at) OVER own AS valid_to,
       lead(customer_code) OVER own IS NULL AS is_current
FROM versions
WINDOW own AS (PARTITION BY customer_code ORDER BY change_id NULLS FIRST)
