WITH breaches AS (
    SELECT topic
    FROM judged_activity
    WHERE ingested_at >= (SELECT max(ingested_at) FROM messages) - INTERVAL 1 HOUR
    GROUP BY topic
    HAVING 100 * count(*) FILTER (NOT is_sound) > 20 * count(*)
),
sizes AS (
    SELECT count(*) FILTER (topic = 'listen_events') AS silver_listen_events,
        count(*) FILTER (topic = 'page_view_events') AS silver_page_view_events,
        count(DISTINCT user_id) AS pii_mapping,
        count(DISTINCT user_id) FILTER (topic = 'listen_events') AS dim_user,
        count(DISTINCT artist || '||' || song) FILTER (topic = 'listen_events') AS dim_song
    FROM parsed_activity
)
SELECT table_name,
    CASE WHEN EXISTS (FROM breaches) THEN 'blocked' ELSE 'loaded' END AS status,
    CASE WHEN EXISTS (FROM breaches) THEN 0 ELSE size END AS row_count
FROM (UNPIVOT sizes ON COLUMNS(*) INTO NAME table_name VALUE size)
