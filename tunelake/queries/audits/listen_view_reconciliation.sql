SELECT session_id, item_in_session,
    count(*) FILTER (topic = 'listen_events') AS listens,
    count(*) FILTER (topic = 'page_view_events') AS views,
    CASE
        WHEN views = 0 THEN 'listen_only'
        WHEN listens = 0 THEN 'view_only'
        WHEN count(*) > 2 THEN 'repeated'
        WHEN count(DISTINCT (user_id, ts, artist, song, duration)) > 1 THEN 'mismatch'
    END AS problem
FROM activity
WHERE (topic = 'listen_events' OR page = 'NextSong') AND session_id IS NOT NULL AND item_in_session IS NOT NULL
GROUP BY session_id, item_in_session
HAVING problem IS NOT NULL
