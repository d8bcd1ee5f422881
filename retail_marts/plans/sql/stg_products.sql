-- stg products
SELECT * FROM stg_products
