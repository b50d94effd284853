WITH resumed AS (
    SELECT table_name AS topic, reached
    FROM runs
    WHERE bucket_name = 'bronze' AND reached IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY processed_at DESC, reached DESC) = 1
),
fates AS (
    SELECT topic, min(day) AS day, count(*) AS deliveries,
        bool_or(is_new AND ingested_at < TIMESTAMP '2025-03-22') AS is_stored,
        bool_or(is_new) AS is_reachable
    FROM (
        SELECT *, ingested_at > coalesce(reached, TIMESTAMP '1900-02-03') AS is_new
        FROM deliveries LEFT JOIN resumed USING (topic)
        WHERE topic IN ('listen_events', 'page_view_events')
    )
    GROUP BY topic, kafka_partition, kafka_offset
)
SELECT topic, day, sum(deliveries)::BIGINT AS deliveries, count(*) AS messages,
    count(*) FILTER (is_stored) AS "stored",
    count(*) FILTER (is_reachable AND NOT is_stored) AS waiting,
    count(*) FILTER (NOT is_reachable) AS lost,
    0::BIGINT AS doubled
FROM fates
GROUP BY topic, day
