SELECT city AS row_label, product_code AS column_label, dense_rank() OVER (ORDER BY city) AS row_no,
       dense_rank() OVER (ORDER BY product_code) AS column_no, sum(on_hand)::BIGINT AS total_inventory
FROM stock_facts GROUP BY city, product_code
