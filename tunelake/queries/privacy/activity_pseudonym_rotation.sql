SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    sha256(user_id::VARCHAR || 'next_salt') AS user_pseudo_id,
    count(DISTINCT song) FILTER (topic = 'listen_events') AS songs_played,
    coalesce(sum(duration) FILTER (topic = 'listen_events'), 0) AS listen_duration,
    count(*) FILTER (topic = 'page_view_events') AS page_views
FROM activity
WHERE user_id IS NULL OR user_id IN (SELECT user_id FROM prior_vault EXCEPT SELECT user_id FROM erased)
GROUP BY window_start, user_id
