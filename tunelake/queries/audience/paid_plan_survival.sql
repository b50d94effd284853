WITH changes AS (
    SELECT *, auth IS DISTINCT FROM 'Cancelled' AND lower(trim(level, ' ')) = 'paid' AS pays
    FROM last_events
    WHERE topic = 'status_change_events' AND user_id IS NOT NULL
        AND (auth = 'Cancelled' OR lower(trim(level, ' ')) IN ('paid', 'free'))
),
turns AS (
    SELECT * FROM changes
    QUALIFY pays <> lag(pays, 1, false) OVER (PARTITION BY user_id ORDER BY ingested_at, kafka_partition, kafka_offset)
),
spells AS (
    SELECT ingested_at AS began,
        lead(ingested_at) OVER (PARTITION BY user_id ORDER BY ingested_at, kafka_partition, kafka_offset) AS ended_at,
        (SELECT max(ingested_at) FROM deliveries WHERE topic = 'status_change_events') AS as_of
    FROM turns
    QUALIFY pays
),
lengths AS (
    SELECT ((epoch_us(coalesce(ended_at, as_of)) - epoch_us(began)) // 86400000000)::INTEGER AS days,
        count(ended_at) AS ended, count(*) FILTER (ended_at IS NULL) AS still_running
    FROM spells
    GROUP BY ALL
)
SELECT days, at_risk, ended, still_running, product(1 - ended / at_risk) OVER (ORDER BY days) AS survival
FROM (SELECT *, (sum(ended + still_running) OVER (ORDER BY days DESC))::BIGINT AS at_risk FROM lengths)
