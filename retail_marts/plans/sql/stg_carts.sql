-- stg carts
SELECT * FROM stg_carts
