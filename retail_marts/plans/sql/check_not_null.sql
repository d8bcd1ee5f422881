-- check not null
SELECT 'stg_products' AS model, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS failures FROM stg_products
UNION ALL
SELECT 'stg_users' AS model, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS failures FROM stg_users
UNION ALL
SELECT 'stg_users' AS model, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS failures FROM stg_users
UNION ALL
SELECT 'stg_carts' AS model, 'cart_id' AS column_name, count(*) FILTER (WHERE cart_id IS NULL) AS failures FROM stg_carts
UNION ALL
SELECT 'stg_carts' AS model, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS failures FROM stg_carts
UNION ALL
SELECT 'int_cart_items_enriched' AS model, 'cart_id' AS column_name, count(*) FILTER (WHERE cart_id IS NULL) AS failures FROM int_cart_items_enriched
UNION ALL
SELECT 'int_cart_items_enriched' AS model, 'line_number' AS column_name, count(*) FILTER (WHERE line_number IS NULL) AS failures FROM int_cart_items_enriched
UNION ALL
SELECT 'int_cart_items_enriched' AS model, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS failures FROM int_cart_items_enriched
UNION ALL
SELECT 'int_product_sales_summary' AS model, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS failures FROM int_product_sales_summary
UNION ALL
SELECT 'int_user_cart_summary' AS model, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS failures FROM int_user_cart_summary
UNION ALL
SELECT 'fct_sales' AS model, 'cart_id' AS column_name, count(*) FILTER (WHERE cart_id IS NULL) AS failures FROM fct_sales
UNION ALL
SELECT 'fct_sales' AS model, 'line_number' AS column_name, count(*) FILTER (WHERE line_number IS NULL) AS failures FROM fct_sales
UNION ALL
SELECT 'fct_sales' AS model, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS failures FROM fct_sales
UNION ALL
SELECT 'fct_sales' AS model, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS failures FROM fct_sales
UNION ALL
SELECT 'dim_products' AS model, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS failures FROM dim_products
UNION ALL
SELECT 'dim_users' AS model, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS failures FROM dim_users
UNION ALL
SELECT 'dim_users' AS model, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS failures FROM dim_users
UNION ALL
SELECT 'mart_product_performance' AS model, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS failures FROM mart_product_performance
UNION ALL
SELECT 'mart_customer_performance' AS model, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS failures FROM mart_customer_performance
UNION ALL
SELECT 'mart_inventory_risk' AS model, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS failures FROM mart_inventory_risk
UNION ALL
SELECT 'mart_inventory_risk' AS model, 'inventory_risk_level' AS column_name, count(*) FILTER (WHERE inventory_risk_level IS NULL) AS failures FROM mart_inventory_risk
