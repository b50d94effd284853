WITH marks AS (
    SELECT table_name AS topic, first(reached ORDER BY processed_at DESC, reached DESC) AS reached
    FROM runs
    WHERE bucket_name = 'bronze' AND reached IS NOT NULL
    GROUP BY ALL
)
SELECT topic, kafka_partition, kafka_offset, ingested_at, happened_at AS ts, user_pseudo_id,
    coalesce(reached, TIMESTAMP '1900-02-03') AS old_watermark,
    max(ingested_at) OVER (PARTITION BY topic) AS new_watermark
FROM activity LEFT JOIN marks USING (topic)
WHERE ingested_at > old_watermark
