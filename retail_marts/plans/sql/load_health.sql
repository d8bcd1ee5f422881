-- load health
SELECT source_name, target_table, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'FAILED') AS failures,
       count(*) FILTER (WHERE status = 'SUCCESS') AS successes,
       cast(coalesce(sum(rows_loaded) FILTER (WHERE status = 'SUCCESS'), 0) AS BIGINT) AS rows_loaded,
       arg_max(status, (started_at, log_id)) AS latest_status,
       max(started_at) AS latest_started_at,
       max(finished_at) FILTER (WHERE status = 'SUCCESS') AS last_success_at
FROM ingestion_log GROUP BY source_name, target_table
