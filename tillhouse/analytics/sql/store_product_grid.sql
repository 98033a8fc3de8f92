SELECT store_code, product_code, coalesce(on_hand, 0) AS on_hand, counted_on,
       CASE WHEN counted_on IS NULL THEN 'not_carried' WHEN on_hand > 0 THEN 'in_stock' ELSE 'sold_out' END AS status
FROM located_stores CROSS JOIN products LEFT JOIN latest_stock USING (store_code, product_code)
