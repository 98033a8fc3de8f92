WITH zero_counts AS (
    SELECT store_code, product_code, zero.counted_on, restock.counted_on AS restocked_on
    FROM (FROM stock_facts WHERE on_hand = 0) zero
    LEFT JOIN LATERAL (
        SELECT min(counted_on) AS counted_on FROM stock_facts later
        WHERE later.store_code = zero.store_code AND later.product_code = zero.product_code
          AND later.counted_on > zero.counted_on AND later.on_hand > 0
    ) restock ON true
)
SELECT store_code, product_code, min(counted_on) AS sold_out_on, restocked_on,
       (restocked_on - min(counted_on))::INT AS days_sold_out
FROM zero_counts GROUP BY store_code, product_code, restocked_on
