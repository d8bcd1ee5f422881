-- stg cart items
SELECT * FROM stg_cart_items
