WITH letters AS (
    SELECT *, coalesce(list_has_any(
        regexp_extract_all(payload, '"userId" *: *"?(-?[0-9]+)', 1), (SELECT list(user_id::VARCHAR) FROM erased)
    ), false) AS is_named
    FROM judged_activity
    WHERE NOT is_sound
)
SELECT topic, kafka_partition, kafka_offset, ingested_at, is_named AS erased,
    CASE WHEN NOT is_named THEN payload END AS corrupt_record
FROM letters
