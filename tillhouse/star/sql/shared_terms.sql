WITH located_stores AS (
    SELECT store_code, phone, city_code, city, state, office_address
    FROM stores JOIN offices USING (city_code)
),
store_cities AS (
    SELECT city_code, city, state, min(store_code) AS store_code FROM located_stores GROUP BY ALL
),
sales AS (
    SELECT order_code, product_code, product_description, list_price,
           customer_code, customer_name, first_order_date, city_code, city, state, store_code,
           order_date, year(order_date)::INT AS year, month(order_date)::INT AS month, day(order_date)::INT AS day,
           quantity, unit_price, (quantity * unit_price::DECIMAL(28, 2))::DECIMAL(29, 2) AS amount
    FROM (SELECT DISTINCT order_code, product_code, quantity, unit_price FROM order_lines)
    JOIN order_headers USING (order_code)
    JOIN customers USING (customer_code)
    JOIN products USING (product_code)
    LEFT JOIN store_cities USING (city_code)
),
city_sales AS (
    SELECT * FROM sales WHERE store_code IS NOT NULL
),
stock_facts AS (
    SELECT located_stores.*, product_code, product_description, size, weight, list_price, on_hand, counted_on,
           year(counted_on)::INT AS year, month(counted_on)::INT AS month, day(counted_on)::INT AS day
    FROM (
        SELECT store_code, product_code, on_hand, created_at::DATE AS counted_on
        FROM stock_counts
        QUALIFY row_number() OVER (PARTITION BY store_code, product_code, created_at::DATE ORDER BY created_at) = 1
    )
    JOIN located_stores USING (store_code)
    JOIN products USING (product_code)
),
stock_totals AS (
    SELECT * EXCLUDE (on_hand, counted_on, year, month, day), sum(on_hand)::BIGINT AS total_inventory
    FROM stock_facts GROUP BY ALL
),
latest_stock AS (
    SELECT * FROM stock_facts
    QUALIFY row_number() OVER (PARTITION BY store_code, product_code ORDER BY counted_on DESC) = 1
),
subtypes AS (
    SELECT customer_code,
           CASE WHEN postal.created_at IS NULL THEN 'du_lich'
                WHEN travel.created_at IS NULL THEN 'buu_dien'
                ELSE 'ca_hai' END AS customer_type
    FROM travel_customers travel FULL JOIN postal_customers postal USING (customer_code)
),
changed_stores AS (
    SELECT store_code, city_code, phone
    FROM (FROM stores UNION ALL BY NAME FROM store_changes)
    QUALIFY row_number() OVER (PARTITION BY store_code ORDER BY change_id DESC NULLS LAST) = 1
),
reloaded_stores AS (
    SELECT store_code, city_code, phone, store_code NOT IN (SELECT store_code FROM located_stores) AS is_new
    FROM (
        SELECT store_code, city_code, phone, 1 AS load_no FROM located_stores
        UNION ALL
        SELECT store_code, city_code, phone, 2 FROM changed_stores SEMI JOIN offices USING (city_code)
    )
    QUALIFY row_number() OVER (PARTITION BY store_code ORDER BY load_no DESC) = 1
),
changed_customers AS (
    SELECT customer_code, customer_name, city_code, first_order_date, change_id AS last_change_id,
           customer_code NOT IN (SELECT customer_code FROM customers) AS is_new
    FROM (FROM customers UNION ALL BY NAME FROM customer_changes)
    QUALIFY row_number() OVER (PARTITION BY customer_code ORDER BY change_id DESC NULLS LAST) = 1
),
valid_intake AS (
    SELECT intake_id, order_code, customer_code, product_code, created_at,
           try_cast(order_date AS DATE) AS order_date,
           try_cast(quantity AS INT) AS quantity,
           try_cast(unit_price AS DECIMAL(18, 2)) AS unit_price
    FROM order_intake sent
    WHERE length(order_code) BETWEEN 1 AND 20
      AND customer_code IN (SELECT customer_code FROM customers)
      AND product_code IN (SELECT product_code FROM products)
      AND regexp_full_match(sent.order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(sent.order_date AS DATE) >= DATE '0001-01-01'
      AND regexp_full_match(sent.quantity, '[0-9]{1,9}') AND try_cast(sent.quantity AS INT) > 0
      AND regexp_full_match(sent.unit_price, '[0-9]{1,16}([.][0-9]{1,2})?')
)
