SELECT topic, time_bucket(INTERVAL 5 MINUTE, ingested_at) AS window_start,
    count(*) FILTER (is_sound) AS valid_count,
    count(*) FILTER (NOT is_sound) AS dlq_count,
    100 * count(*) FILTER (NOT is_sound) / count(*) AS error_rate,
    100 * count(*) FILTER (NOT is_sound) > 5 * count(*) AS alert
FROM judged
WHERE topic IN ('listen_events', 'page_view_events', 'auth_events', 'status_change_events')
GROUP BY ALL
