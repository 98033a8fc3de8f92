WITH cohorts AS (
    SELECT strftime(first_order_date, '%Y-%m') AS cohort_month, count(*) AS cohort_size FROM customers GROUP BY ALL
),
activity AS (
    SELECT strftime(first_order_date, '%Y-%m') AS cohort_month,
           date_diff('month', first_order_date, order_date)::INT AS months_since,
           count(DISTINCT customer_code) AS active_customers, sum(amount) AS total_sales
    FROM sales GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, active_customers, total_sales,
       round((active_customers * 100000 // cohort_size) * 0.001, 2)::DECIMAL(38, 2) AS retention_pct
FROM activity JOIN cohorts USING (cohort_month)
