SELECT time_bucket(INTERVAL 5 MINUTE, ingested_at) AS window_start,
    count(DISTINCT user_id) FILTER (topic = 'page_view_events') AS active_users,
    count(*) FILTER (topic = 'page_view_events') AS total_page_views,
    count(*) FILTER (status >= 400) AS total_errors,
    coalesce(sum(duration) FILTER (topic = 'listen_events'), 0) AS listen_duration,
    count(artist || song) FILTER (topic = 'listen_events') AS plays,
    count(DISTINCT artist || '||' || song) FILTER (topic = 'listen_events') AS songs
FROM parsed_activity
GROUP BY ALL
