-- build marts
SELECT 'staging' AS layer, 'stg_products' AS model, count(*) AS rows FROM stg_products
UNION ALL
SELECT 'staging' AS layer, 'stg_users' AS model, count(*) AS rows FROM stg_users
UNION ALL
SELECT 'staging' AS layer, 'stg_carts' AS model, count(*) AS rows FROM stg_carts
UNION ALL
SELECT 'staging' AS layer, 'stg_cart_items' AS model, count(*) AS rows FROM stg_cart_items
UNION ALL
SELECT 'intermediate' AS layer, 'int_cart_items_enriched' AS model, count(*) AS rows FROM int_cart_items_enriched
UNION ALL
SELECT 'intermediate' AS layer, 'int_product_sales_summary' AS model, count(*) AS rows FROM int_product_sales_summary
UNION ALL
SELECT 'intermediate' AS layer, 'int_user_cart_summary' AS model, count(*) AS rows FROM int_user_cart_summary
UNION ALL
SELECT 'marts' AS layer, 'dim_products' AS model, count(*) AS rows FROM dim_products
UNION ALL
SELECT 'marts' AS layer, 'dim_users' AS model, count(*) AS rows FROM dim_users
UNION ALL
SELECT 'marts' AS layer, 'fct_sales' AS model, count(*) AS rows FROM fct_sales
UNION ALL
SELECT 'marts' AS layer, 'mart_product_performance' AS model, count(*) AS rows FROM mart_product_performance
UNION ALL
SELECT 'marts' AS layer, 'mart_customer_performance' AS model, count(*) AS rows FROM mart_customer_performance
UNION ALL
SELECT 'marts' AS layer, 'mart_category_performance' AS model, count(*) AS rows FROM mart_category_performance
UNION ALL
SELECT 'marts' AS layer, 'mart_inventory_risk' AS model, count(*) AS rows FROM mart_inventory_risk
