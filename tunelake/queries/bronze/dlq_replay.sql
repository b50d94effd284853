WITH broken AS (
    SELECT * FROM judged_activity
    QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY ingested_at DESC) = 1
        AND NOT is_sound
),
sorted AS (
    SELECT topic, kafka_partition, kafka_offset,
        CASE
            WHEN body IS NULL THEN 'not_object'
            WHEN len([v FOR v IN longs IF v <> 'null' AND NOT (
                    regexp_full_match(v, '"?-?(0|[1-9]\d*)"?') AND try_cast(trim(v, '"') AS BIGINT) IS NOT NULL)]) = 0
                AND len([v FOR v IN ints IF v <> 'null' AND NOT (
                    regexp_full_match(v, '"?-?(0|[1-9]\d*)"?') AND try_cast(trim(v, '"') AS INTEGER) IS NOT NULL)]) = 0
                AND len([v FOR v IN doubles IF v <> 'null'
                    AND NOT regexp_full_match(v, '"?-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"?')]) = 0
                THEN 'repaired'
            ELSE 'bad_value'
        END AS outcome,
        CASE WHEN outcome = 'repaired' THEN body END AS repaired
    FROM broken
)
SELECT topic, kafka_partition, kafka_offset, outcome,
    (repaired ->> 'ts')::BIGINT AS ts,
    (repaired ->> 'sessionId')::BIGINT AS session_id,
    (repaired ->> 'userId')::BIGINT AS user_id,
    (repaired ->> 'duration')::DOUBLE AS duration
FROM sorted
