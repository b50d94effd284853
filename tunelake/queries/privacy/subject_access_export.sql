SELECT source, kafka_partition, kafka_offset, recorded_at, user_id, first_name, last_name, zip, lon, lat
FROM (
    SELECT *, topic AS source, ingested_at AS recorded_at FROM last_events
    UNION ALL BY NAME
    SELECT *, 'pii_mapping_prior' AS source, updated_at AS recorded_at FROM prior_vault
)
WHERE user_id IN (SELECT user_id FROM privacy_requests WHERE kind = 'access')
