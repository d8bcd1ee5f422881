-- check unique
SELECT 'stg_products' AS model, 'product_id' AS column_name, (SELECT count(*) FROM (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_users' AS model, 'user_id' AS column_name, (SELECT count(*) FROM (SELECT user_id FROM stg_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_carts' AS model, 'cart_id' AS column_name, (SELECT count(*) FROM (SELECT cart_id FROM stg_carts WHERE cart_id IS NOT NULL GROUP BY cart_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'int_product_sales_summary' AS model, 'product_id' AS column_name, (SELECT count(*) FROM (SELECT product_id FROM int_product_sales_summary WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'int_user_cart_summary' AS model, 'user_id' AS column_name, (SELECT count(*) FROM (SELECT user_id FROM int_user_cart_summary WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'dim_products' AS model, 'product_id' AS column_name, (SELECT count(*) FROM (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'dim_users' AS model, 'user_id' AS column_name, (SELECT count(*) FROM (SELECT user_id FROM dim_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'mart_product_performance' AS model, 'product_id' AS column_name, (SELECT count(*) FROM (SELECT product_id FROM mart_product_performance WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'mart_customer_performance' AS model, 'user_id' AS column_name, (SELECT count(*) FROM (SELECT user_id FROM mart_customer_performance WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'mart_inventory_risk' AS model, 'product_id' AS column_name, (SELECT count(*) FROM (SELECT product_id FROM mart_inventory_risk WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS failures
