WITH versions AS (
    SELECT user_pseudo_id, level AS held, start_date
    FROM (
        SELECT * FROM prior_users
        UNION ALL BY NAME
        SELECT *, ingested_at AS start_date FROM last_events WHERE topic = 'status_change_events' AND user_id IS NOT NULL
    )
    QUALIFY row_number() OVER (
        PARTITION BY user_pseudo_id, start_date ORDER BY kafka_partition DESC NULLS LAST, kafka_offset DESC) = 1
)
SELECT day, coalesce(held, 'unknown') AS level, count(DISTINCT user_id) AS users,
    coalesce(sum(duration) FILTER (topic = 'listen_events'), 0) AS listen_duration,
    count(*) FILTER (topic = 'page_view_events') AS page_views
FROM activity a ASOF LEFT JOIN versions v ON a.user_pseudo_id = v.user_pseudo_id AND a.window_start >= v.start_date
GROUP BY 1, 2
