SELECT topic, kafka_partition, kafka_offset, ingested_at, payload AS corrupt_record
FROM judged_activity
WHERE NOT is_sound
