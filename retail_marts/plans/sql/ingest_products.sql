-- ingest products
SELECT * FROM raw_products
