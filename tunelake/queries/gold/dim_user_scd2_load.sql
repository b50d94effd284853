WITH timed AS (
    SELECT *, max(ingested_at) OVER (PARTITION BY day < DATE '2025-03-12', day < DATE '2025-03-22') AS run_at
    FROM listened
),
states AS (
    SELECT user_pseudo_id, level, masked_zip AS zip, gender, run_at, to_json([level, masked_zip, gender]) AS looks
    FROM timed
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, run_at ORDER BY ts DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC) = 1
),
stored AS (SELECT *, to_json([level, zip, gender]) AS looks FROM prior_users),
-- A state opens a version unless the user's run before, or else a stored current row, shows the same.
opened AS (
    SELECT *
    FROM (SELECT *, lag(looks) OVER (PARTITION BY user_pseudo_id ORDER BY run_at) AS looked FROM states) s
    WHERE coalesce(looks <> looked, NOT EXISTS (
        FROM stored p WHERE p.user_pseudo_id = s.user_pseudo_id AND p.is_current AND p.looks = s.looks))
),
ever_current AS (
    SELECT user_pseudo_id, level, zip, gender, start_date, end_date, looks, TIMESTAMP '-infinity' AS since
    FROM stored WHERE is_current
    UNION ALL
    SELECT user_pseudo_id, level, zip, gender, run_at, NULL, looks, run_at FROM opened
),
closed AS (
    SELECT *, (
        SELECT min(run_at) FROM states s
        WHERE s.user_pseudo_id = v.user_pseudo_id AND s.run_at > v.since AND s.looks <> v.looks) AS closed_at
    FROM ever_current v
)
SELECT * FROM prior_users WHERE NOT is_current
UNION ALL
SELECT user_pseudo_id, level, zip, gender, start_date, coalesce(closed_at, end_date), closed_at IS NULL FROM closed
