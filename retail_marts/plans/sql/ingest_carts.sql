-- ingest carts
SELECT * FROM raw_carts
