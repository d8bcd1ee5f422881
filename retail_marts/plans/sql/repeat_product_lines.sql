-- repeat product lines
SELECT cart_id, product_id, count(*) AS lines, cast(sum(quantity) AS BIGINT) AS quantity,
       min(line_number) AS first_line
FROM raw_cart_items WHERE product_id IS NOT NULL
GROUP BY cart_id, product_id HAVING count(*) >= 2
