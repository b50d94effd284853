WITH timed AS (
    SELECT *, max(ingested_at) OVER (PARTITION BY ingested_at < TIMESTAMP '2025-03-22') AS start_date FROM last_events
),
states AS (
    SELECT user_pseudo_id, level, masked_zip AS zip, gender, start_date
    FROM timed
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, start_date ORDER BY ts DESC NULLS LAST, topic DESC, kafka_partition DESC, kafka_offset DESC
    ) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY lag([level, zip, gender]) OVER (PARTITION BY user_pseudo_id ORDER BY start_date)
        IS DISTINCT FROM [level, zip, gender]
)
SELECT *, end_date IS NULL AS is_current
FROM (SELECT *, lead(start_date) OVER (PARTITION BY user_pseudo_id ORDER BY start_date) AS end_date FROM changes)
