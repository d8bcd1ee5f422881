-- refresh all
SELECT model, column_name, test, cast(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (SELECT model, column_name, 'not_null' AS test, failures FROM (SELECT 'stg_products' AS model, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS failures FROM stg_products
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
SELECT 'mart_inventory_risk' AS model, 'inventory_risk_level' AS column_name, count(*) FILTER (WHERE inventory_risk_level IS NULL) AS failures FROM mart_inventory_risk)
      UNION ALL SELECT model, column_name, 'unique', failures FROM (SELECT 'stg_products' AS model, 'product_id' AS column_name, (SELECT count(*) FROM (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS failures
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
SELECT 'mart_inventory_risk' AS model, 'product_id' AS column_name, (SELECT count(*) FROM (SELECT product_id FROM mart_inventory_risk WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS failures)
      UNION ALL SELECT model, column_name, 'relationships', failures FROM (SELECT 'stg_carts' AS model, 'user_id' AS column_name, 'stg_users' AS parent_model, 'user_id' AS parent_column, (SELECT count(*) FROM stg_carts WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM stg_users WHERE user_id IS NOT NULL)) AS failures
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
SELECT 'int_user_cart_summary' AS model, 'user_id' AS column_name, 'stg_users' AS parent_model, 'user_id' AS parent_column, (SELECT count(*) FROM int_user_cart_summary WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM stg_users WHERE user_id IS NOT NULL)) AS failures))
