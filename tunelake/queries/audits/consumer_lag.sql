WITH firsts AS (
    SELECT * FROM messages
    QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY ingested_at) = 1
),
flows AS (
    SELECT topic, kafka_partition, time_bucket(INTERVAL 5 MINUTE, moment) AS began, sum(made) AS made, sum(used) AS used
    FROM (
        SELECT topic, kafka_partition, produced_at AS moment, 1 AS made, 0 AS used FROM firsts
        UNION ALL SELECT topic, kafka_partition, ingested_at, 0, 1 FROM firsts
    )
    GROUP BY ALL
),
partitions AS (
    SELECT topic, window_start, kafka_partition,
        coalesce(sum(made) FILTER (began = window_start), 0) AS produced,
        coalesce(sum(used) FILTER (began = window_start), 0) AS consumed,
        coalesce(sum(made - used) FILTER (began <= window_start), 0) AS backlog
    FROM (SELECT DISTINCT topic, began AS window_start FROM flows) JOIN flows USING (topic)
    GROUP BY topic, window_start, kafka_partition
)
SELECT topic, window_start, sum(produced)::BIGINT AS produced, sum(consumed)::BIGINT AS consumed,
    sum(consumed) / 5 AS rate_per_minute, sum(backlog)::BIGINT AS total_lag, max(backlog)::BIGINT AS max_partition_lag
FROM partitions
GROUP BY topic, window_start
