WITH early_flags AS (
    SELECT *,
           customer_code IN (SELECT customer_code FROM travel_customers WHERE created_at < '2024-07-01') AS is_travel,
           customer_code IN (SELECT customer_code FROM postal_customers WHERE created_at < '2024-07-01') AS is_postal
    FROM customers
),
earlier AS (
    SELECT customer_code, customer_name, city_code, first_order_date, true AS is_same,
           CASE WHEN is_travel AND is_postal THEN 'ca_hai' WHEN is_travel THEN 'du_lich'
                WHEN is_postal THEN 'buu_dien' ELSE 'thuong' END AS customer_type
    FROM early_flags
),
later AS (
    SELECT changed_customers.*, coalesce(customer_type, 'thuong') AS customer_type,
           row_number() OVER (ORDER BY is_new, customer_code) AS customer_key
    FROM changed_customers LEFT JOIN subtypes USING (customer_code)
)
SELECT customer_code, customer_key, CASE WHEN NOT is_new THEN customer_key END AS earlier_key,
       customer_name, city_code, first_order_date, customer_type,
       CASE WHEN is_new THEN 'inserted' WHEN is_same THEN 'unchanged' ELSE 'updated' END AS outcome
FROM later LEFT JOIN earlier USING (customer_code, customer_name, city_code, first_order_date, customer_type)
