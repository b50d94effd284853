SELECT user_id, first_name, last_name, zip, lon, lat, sha256(user_id::VARCHAR || 'demo_salt') AS user_pseudo_id, updated_at
FROM (
    SELECT *, 0 AS trust FROM prior_vault
    UNION ALL BY NAME
    SELECT *, ingested_at AS updated_at, CASE topic WHEN 'listen_events' THEN 1 ELSE 2 END AS trust
    FROM deliveries
    WHERE user_id IS NOT NULL AND topic IN ('listen_events', 'page_view_events')
)
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY updated_at DESC, trust DESC, kafka_partition DESC, kafka_offset DESC) = 1
