WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY ts, item_in_session NULLS FIRST, kafka_partition, kafka_offset) AS place
    FROM viewed
    WHERE session_id IS NOT NULL AND ts IS NOT NULL
)
SELECT session_id, first(user_pseudo_id ORDER BY place) FILTER (user_id IS NOT NULL) AS user_pseudo_id,
    min(ts) AS first_ts, max(ts) AS last_ts,
    first(page ORDER BY place) AS entry_page, last(page ORDER BY place) AS exit_page,
    count(*) AS page_views, count(*) FILTER (page = 'NextSong') AS songs, count(*) FILTER (status >= 400) AS errors,
    count(DISTINCT user_id) AS users
FROM placed
GROUP BY session_id
