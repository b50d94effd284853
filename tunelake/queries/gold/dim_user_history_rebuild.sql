WITH states AS (
    SELECT user_pseudo_id, level, masked_zip AS zip, gender, happened_at AS start_date
    FROM viewed
    WHERE user_id IS NOT NULL AND happened_at >= TIMESTAMP '1970-01-01'
    QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY kafka_partition DESC, kafka_offset DESC) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY [level, zip, gender]
        IS DISTINCT FROM lag([level, zip, gender]) OVER (PARTITION BY user_pseudo_id ORDER BY start_date)
)
SELECT *, lead(start_date) OVER (PARTITION BY user_pseudo_id ORDER BY start_date) AS end_date,
    end_date IS NULL AS is_current
FROM changes
