-- orphan cart lines
SELECT i.cart_id, i.line_number, i.product_id, c.user_id, 'unknown_product' AS reason
FROM raw_cart_items i LEFT JOIN raw_carts c ON i.cart_id = c.cart_id
WHERE i.product_id IS NOT NULL AND i.product_id NOT IN (SELECT product_id FROM raw_products)
UNION ALL
SELECT i.cart_id, i.line_number, i.product_id, c.user_id, 'missing_product'
FROM raw_cart_items i LEFT JOIN raw_carts c ON i.cart_id = c.cart_id
WHERE i.product_id IS NULL
UNION ALL
SELECT i.cart_id, i.line_number, i.product_id, c.user_id, 'unknown_user'
FROM raw_cart_items i LEFT JOIN raw_carts c ON i.cart_id = c.cart_id
WHERE c.cart_id IS NULL OR c.user_id IS NULL OR c.user_id NOT IN (SELECT user_id FROM raw_users)
