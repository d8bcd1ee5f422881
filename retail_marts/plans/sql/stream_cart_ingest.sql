-- stream cart ingest: the line table ends where the batch cart load ends
SELECT * FROM raw_cart_items
