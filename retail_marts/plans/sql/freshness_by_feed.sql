-- freshness by feed
, feed_times AS (
    SELECT 'product_feed' AS feed, max(fetched_at) FILTER (WHERE fetched_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00') AS latest_at FROM product_feed
    UNION ALL
    SELECT 'cart_feed', max(fetched_at) FILTER (WHERE fetched_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00') FROM cart_feed
    UNION ALL
    SELECT 'user_feed', max(extracted_at) FILTER (WHERE extracted_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00')
    FROM user_manifests WHERE envelope_id IN (SELECT envelope_id FROM user_feed)
),
aged AS (SELECT *, (epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(latest_at)) / 3600000000.0 AS hours_since FROM feed_times)
SELECT feed, latest_at, hours_since, latest_at IS NULL OR hours_since > 840 AS stale FROM aged
