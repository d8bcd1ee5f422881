-- stream product ingest: ends where the batch product load ends
SELECT * FROM raw_products
