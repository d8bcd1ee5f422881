-- check relationship
SELECT 'stg_carts' AS model, 'user_id' AS column_name, 'stg_users' AS parent_model, 'user_id' AS parent_column, (SELECT count(*) FROM stg_carts WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM stg_users WHERE user_id IS NOT NULL)) AS failures
UNION ALL
SELECT 'stg_cart_items' AS model, 'cart_id' AS column_name, 'stg_carts' AS parent_model, 'cart_id' AS parent_column, (SELECT count(*) FROM stg_cart_items WHERE cart_id IS NOT NULL AND cart_id NOT IN (SELECT cart_id FROM stg_carts WHERE cart_id IS NOT NULL)) AS failures
UNION ALL
SELECT 'stg_cart_items' AS model, 'product_id' AS column_name, 'stg_products' AS parent_model, 'product_id' AS parent_column, (SELECT count(*) FROM stg_cart_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL)) AS failures
UNION ALL
SELECT 'int_cart_items_enriched' AS model, 'cart_id' AS column_name, 'stg_carts' AS parent_model, 'cart_id' AS parent_column, (SELECT count(*) FROM int_cart_items_enriched WHERE cart_id IS NOT NULL AND cart_id NOT IN (SELECT cart_id FROM stg_carts WHERE cart_id IS NOT NULL)) AS failures
UNION ALL
SELECT 'int_cart_items_enriched' AS model, 'product_id' AS column_name, 'stg_products' AS parent_model, 'product_id' AS parent_column, (SELECT count(*) FROM int_cart_items_enriched WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL)) AS failures
UNION ALL
SELECT 'int_cart_items_enriched' AS model, 'user_id' AS column_name, 'stg_users' AS parent_model, 'user_id' AS parent_column, (SELECT count(*) FROM int_cart_items_enriched WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM stg_users WHERE user_id IS NOT NULL)) AS failures
UNION ALL
SELECT 'int_product_sales_summary' AS model, 'product_id' AS column_name, 'stg_products' AS parent_model, 'product_id' AS parent_column, (SELECT count(*) FROM int_product_sales_summary WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL)) AS failures
UNION ALL
SELECT 'int_user_cart_summary' AS model, 'user_id' AS column_name, 'stg_users' AS parent_model, 'user_id' AS parent_column, (SELECT count(*) FROM int_user_cart_summary WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM stg_users WHERE user_id IS NOT NULL)) AS failures
