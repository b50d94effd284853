WITH placed AS (
    SELECT session_id, page, lag(page, 1, '(start)') OVER visit AS came_from, lead(page) OVER visit IS NULL AS is_last
    FROM viewed
    WHERE session_id IS NOT NULL AND ts IS NOT NULL AND page IS NOT NULL
    WINDOW visit AS (PARTITION BY session_id ORDER BY ts, item_in_session NULLS FIRST, kafka_partition, kafka_offset)
)
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT session_id) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM (
    SELECT session_id, came_from AS from_page, page AS to_page FROM placed
    UNION ALL SELECT session_id, page, '(end)' FROM placed WHERE is_last
)
GROUP BY from_page, to_page
