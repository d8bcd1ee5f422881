-- check accepted values
SELECT * FROM ingestion_log WHERE status IS NOT NULL AND status NOT IN ('SUCCESS', 'FAILED')
