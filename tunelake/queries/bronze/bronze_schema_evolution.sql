SELECT kafka_partition, kafka_offset, ingested_at, user_id, artist, song, duration,
    CASE WHEN ingested_at >= TIMESTAMP '2025-04-02' THEN device_type END AS device_type
FROM parsed
WHERE topic = 'listen_events'
