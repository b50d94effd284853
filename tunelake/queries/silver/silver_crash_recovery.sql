SELECT topic, kafka_partition, kafka_offset, ingested_at,
    CASE WHEN day < DATE '2025-03-12' THEN 1 WHEN day < DATE '2025-03-22' THEN 2 ELSE 3 END AS run_no,
    user_pseudo_id
FROM deliveries
WHERE topic IN ('listen_events', 'page_view_events')
QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY run_no, ingested_at DESC) = 1
