SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (level = 'paid') AS paid_users,
    count(DISTINCT user_id) FILTER (level = 'free') AS free_users,
    count(*) FILTER (page = 'NextSong') AS total_listens,
    count(*) AS total_page_views,
    count(*) FILTER (status >= 400) AS total_errors
FROM first_events
WHERE topic = 'page_view_events'
GROUP BY ALL
