WITH cells AS (
    SELECT year, coalesce(customer_type, 'thuong') AS customer_type, isodow(order_date) >= 6 AS is_weekend,
           count(DISTINCT order_code) AS order_count, count(DISTINCT customer_code) AS buyer_count,
           sum(quantity)::BIGINT AS total_quantity, sum(amount) AS total_sales
    FROM sales LEFT JOIN subtypes USING (customer_code) GROUP BY ALL
)
SELECT *,
       round((((total_sales * 100)::HUGEINT * 100000)
              // nullif((sum(total_sales) OVER (PARTITION BY year) * 100)::HUGEINT, 0))
             ::DECIMAL(34, 0) * 0.001, 2)::DECIMAL(38, 2) AS share_pct
FROM cells
