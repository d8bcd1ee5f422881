-- freshness check
SELECT target_table, last_success_at,
       (epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(last_success_at)) / 3600000000.0 AS hours_since,
       last_success_at IS NULL
         OR (epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(last_success_at)) / 3600000000.0 > 840 AS stale
FROM (SELECT target_table,
             max(finished_at) FILTER (WHERE status = 'SUCCESS' AND finished_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00')
               AS last_success_at
      FROM ingestion_log GROUP BY target_table)
