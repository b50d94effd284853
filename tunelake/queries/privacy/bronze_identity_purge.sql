WITH bronze AS (SELECT * FROM deliveries WHERE topic IN ('listen_events', 'page_view_events'))
SELECT topic, kafka_partition, kafka_offset, ingested_at, user_id, first_name, last_name, zip, lon, lat
FROM bronze ANTI JOIN erased USING (user_id)
UNION ALL BY NAME
SELECT topic, kafka_partition, kafka_offset, ingested_at FROM bronze SEMI JOIN erased USING (user_id)
