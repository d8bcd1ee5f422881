-- ingest users
SELECT * FROM raw_users
