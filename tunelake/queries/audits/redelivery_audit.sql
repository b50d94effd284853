SELECT topic, horizon_seconds,
    count(*) FILTER (turn > 1) AS redeliveries,
    count(*) FILTER (ingested_at > first_at + to_seconds(horizon_seconds)) AS missed
FROM (
    SELECT *, unnest([60, 600, 3600, 86400]) AS horizon_seconds
    FROM (
        SELECT topic, ingested_at, row_number() OVER message AS turn, first_value(ingested_at) OVER message AS first_at
        FROM deliveries
        WINDOW message AS (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY ingested_at)
    )
)
GROUP BY ALL
