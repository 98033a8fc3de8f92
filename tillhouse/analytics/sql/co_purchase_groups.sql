WITH RECURSIVE sold AS (
    SELECT order_code, product_code, count(*) OVER (PARTITION BY product_code) AS own_orders FROM sales
),
links AS (
    SELECT one.product_code, other.product_code AS partner
    FROM sold one JOIN sold other USING (order_code)
    GROUP BY one.product_code, other.product_code, one.own_orders, other.own_orders
    HAVING count(*) >= 3 AND count(*) * 20 >= greatest(one.own_orders, other.own_orders)
),
reached (product_code, origin) AS (
    SELECT product_code, product_code
    FROM products ANTI JOIN (FROM links WHERE partner < product_code) USING (product_code)
    UNION
    SELECT partner, origin FROM reached JOIN links USING (product_code) WHERE origin < partner
)
SELECT product_code, min(origin) AS group_code, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY product_code
