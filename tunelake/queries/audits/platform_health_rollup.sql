SELECT grain, period_start,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (level = 'paid') AS paid_users,
    count(DISTINCT user_id) FILTER (level = 'free') AS free_users,
    count(*) FILTER (page = 'NextSong') AS total_listens,
    count(*) AS total_page_views,
    count(*) FILTER (status >= 400) AS total_errors,
    total_errors / total_page_views AS error_rate
FROM (
    SELECT *, unnest(['hour', 'day', 'all']) AS grain,
        unnest([time_bucket(INTERVAL 1 HOUR, ingested_at), day::TIMESTAMP, NULL]) AS period_start
    FROM viewed
)
GROUP BY grain, period_start
