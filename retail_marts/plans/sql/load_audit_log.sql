-- load audit log
SELECT 'shop_products_api' AS source_name, 'raw.raw_products' AS target_table, load_id AS load_key,
       CASE WHEN bool_or(load_id IN (SELECT load_id FROM bad_product_loads)) THEN 'FAILED' ELSE 'SUCCESS' END AS status,
       cast(CASE WHEN bool_or(load_id IN (SELECT load_id FROM bad_product_loads)) THEN 0 ELSE count(*) END AS INTEGER) AS rows_loaded,
       bool_or(load_id IN (SELECT load_id FROM bad_product_loads)) AS has_error
FROM product_feed GROUP BY load_id
UNION ALL
SELECT 'shop_carts_api', 'raw.raw_carts', load_id,
       CASE WHEN bool_or(load_id IN (SELECT load_id FROM bad_cart_loads)) THEN 'FAILED' ELSE 'SUCCESS' END,
       cast(CASE WHEN bool_or(load_id IN (SELECT load_id FROM bad_cart_loads)) THEN 0 ELSE count(*) END AS INTEGER),
       bool_or(load_id IN (SELECT load_id FROM bad_cart_loads))
FROM cart_feed GROUP BY load_id
UNION ALL
SELECT 'shop_carts_api', 'raw.raw_cart_items', load_id,
       CASE WHEN bool_or(load_id IN (SELECT load_id FROM bad_cart_loads)) THEN 'FAILED' ELSE 'SUCCESS' END,
       cast(CASE WHEN bool_or(load_id IN (SELECT load_id FROM bad_cart_loads)) THEN 0
                 ELSE coalesce(sum(len(coalesce(products, []))), 0) END AS INTEGER),
       bool_or(load_id IN (SELECT load_id FROM bad_cart_loads))
FROM cart_feed GROUP BY load_id
UNION ALL
SELECT 'shop_users_api', 'raw.raw_users', envelope_id,
       CASE WHEN envelope_id IN (SELECT envelope_id FROM accepted_envelopes) THEN 'SUCCESS' ELSE 'FAILED' END,
       cast(CASE WHEN envelope_id IN (SELECT envelope_id FROM accepted_envelopes) THEN held ELSE 0 END AS INTEGER),
       envelope_id NOT IN (SELECT envelope_id FROM accepted_envelopes)
FROM envelope_counts
