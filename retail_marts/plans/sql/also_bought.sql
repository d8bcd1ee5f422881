, baskets AS (SELECT DISTINCT cart_id, product_id FROM raw_cart_items WHERE product_id IS NOT NULL),
shared AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_carts
    FROM baskets a JOIN baskets b ON a.cart_id = b.cart_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
),
placed AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_carts DESC, other_product_id) AS position FROM shared)
SELECT p.product_id, position, other_product_id, shared_carts, shared_carts / c.carts AS share
FROM placed p JOIN (SELECT product_id, count(*) AS carts FROM baskets GROUP BY product_id) c ON p.product_id = c.product_id
WHERE position <= 5
