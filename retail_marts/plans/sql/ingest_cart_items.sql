-- ingest cart items
SELECT * FROM raw_cart_items
