-- stream user ingest: ends where the batch customer load ends
SELECT * FROM raw_users
