WITH offsets AS (
    SELECT topic, kafka_partition, kafka_offset, count(*) AS copies,
        lead(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) - kafka_offset - 1 AS gap
    FROM deliveries
    GROUP BY topic, kafka_partition, kafka_offset
)
SELECT topic, kafka_partition, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
    count(*) FILTER (copies > 1) AS redelivered, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
    count(*) FILTER (gap > 0) AS gaps, last_offset - first_offset + 1 - count(*) AS missing,
    coalesce(max(gap), 0) AS longest_gap,
    first(kafka_offset + 1 ORDER BY gap DESC, kafka_offset) FILTER (gap > 0) AS longest_gap_start
FROM offsets
GROUP BY topic, kafka_partition
