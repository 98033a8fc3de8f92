SELECT store_code, row_number() OVER (ORDER BY is_new, store_code) AS store_key, later.phone, later.city_code,
       CASE WHEN is_new THEN 'inserted'
            WHEN later.phone IS DISTINCT FROM earlier.phone OR later.city_code <> earlier.city_code THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM reloaded_stores later LEFT JOIN located_stores earlier USING (store_code)
