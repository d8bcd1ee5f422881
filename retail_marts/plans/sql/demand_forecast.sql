-- units of December 2024, expected from the months before
, first_carts AS (
    SELECT cast(date_trunc('month', fetched_at) AS DATE) AS sold_in, products
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_id, seq, fetched_at) AS position FROM accepted_carts)
    WHERE position = 1
),
first_lines AS (
    SELECT sold_in, line.id AS product_id, line.quantity AS quantity FROM (SELECT sold_in, unnest(products) AS line FROM first_carts)
),
month_weights AS (
    SELECT sold_in, pow(0.9, date_diff('month', sold_in, DATE '2024-12-01')) AS weight
    FROM (SELECT DISTINCT sold_in FROM first_carts WHERE sold_in < DATE '2024-12-01')
)
SELECT product_id,
       round(greatest(sum(coalesce(quantity, 0) * weight) / (SELECT sum(weight) FROM month_weights), 0), 4) AS expected_units,
       cast(coalesce((SELECT sum(quantity) FROM first_lines a WHERE a.product_id = l.product_id AND a.sold_in = DATE '2024-12-01'), 0) AS BIGINT) AS actual_units
FROM first_lines l JOIN month_weights USING (sold_in)
GROUP BY product_id
