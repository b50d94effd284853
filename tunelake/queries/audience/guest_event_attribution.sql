WITH placed AS (
    SELECT *, lead(user_pseudo_id IGNORE NULLS) OVER visit AS next_user, lag(user_pseudo_id IGNORE NULLS) OVER visit AS last_user
    FROM viewed
    WHERE session_id IS NOT NULL AND ts IS NOT NULL
    WINDOW visit AS (PARTITION BY session_id ORDER BY ts, item_in_session NULLS FIRST, kafka_partition, kafka_offset)
)
SELECT kafka_partition, kafka_offset, session_id, page, coalesce(next_user, last_user) AS user_pseudo_id,
    CASE WHEN next_user IS NOT NULL THEN 'next' WHEN last_user IS NOT NULL THEN 'previous' ELSE 'none' END AS method
FROM placed
WHERE user_id IS NULL
