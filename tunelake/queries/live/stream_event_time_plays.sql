WITH timed AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, happened_at) AS began, ingested_at > began + INTERVAL 6 MINUTE AS is_late,
        duration
    FROM first_events
    WHERE topic = 'listen_events' AND year(happened_at) BETWEEN 1970 AND 9998
)
SELECT began AS window_start, began + INTERVAL 5 MINUTE AS window_end,
    count(*) FILTER (NOT is_late) AS plays,
    count(*) FILTER (is_late) AS late_plays,
    coalesce(sum(duration) FILTER (NOT is_late), 0) AS listen_duration
FROM timed
GROUP BY ALL
