WITH entries (question_id, on_day, leader, units, amount) AS (
    SELECT 11, order_date, city, quantity, amount FROM city_sales
    UNION ALL
    SELECT 12, order_date, product_code, quantity, amount FROM sales
    UNION ALL
    SELECT 13, counted_on, city, on_hand, NULL FROM stock_facts
    UNION ALL
    SELECT 14, counted_on, store_code, on_hand, NULL FROM stock_facts
),
totals AS (
    SELECT question_id, left(strftime(on_day, '%Y-%m-%d'), width) AS period, leader,
           sum(units)::BIGINT AS units, sum(amount) AS total_sales
    FROM entries, unnest([4, 7, 10]) widths (width) GROUP BY ALL
)
FROM totals
QUALIFY row_number() OVER (
    PARTITION BY question_id, period ORDER BY if(question_id = 11, 0, units) DESC, total_sales DESC, leader
) = 1
