SELECT store_code, located_stores.city, count(on_hand) AS products_carried,
       count(*) FILTER (on_hand = 0) AS products_sold_out, coalesce(sum(on_hand), 0)::BIGINT AS units,
       coalesce(sum(on_hand * list_price::DECIMAL(28, 2)), 0) AS stock_value
FROM located_stores LEFT JOIN latest_stock USING (store_code) GROUP BY ALL
