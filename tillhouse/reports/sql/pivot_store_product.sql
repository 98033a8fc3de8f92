SELECT store_code AS row_label, product_code AS column_label, dense_rank() OVER (ORDER BY store_code) AS row_no,
       dense_rank() OVER (ORDER BY product_code) AS column_no, total_inventory
FROM stock_totals
