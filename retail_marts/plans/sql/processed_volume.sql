-- processed volume
SELECT (SELECT count(*) FROM raw_carts) AS number_of_carts, (SELECT count(*) FROM raw_cart_items) AS number_of_cart_lines
