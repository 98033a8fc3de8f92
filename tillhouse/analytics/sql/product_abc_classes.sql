WITH totals AS (
    SELECT product_code, coalesce(sum(amount), 0) AS total_sales
    FROM products LEFT JOIN sales USING (product_code) GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER ranking AS sales_rank, sum(total_sales) OVER ranking AS running_sales
    FROM totals WINDOW ranking AS (ORDER BY total_sales DESC, product_code)
)
SELECT *,
       CASE WHEN (running_sales - total_sales) * 100 < sum(total_sales) OVER () * 80 THEN 'A'
            WHEN (running_sales - total_sales) * 100 < sum(total_sales) OVER () * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
