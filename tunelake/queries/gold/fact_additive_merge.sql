WITH halves AS (
    SELECT *, user_id::VARCHAR || (ingested_at < window_start + INTERVAL 150 SECOND) AS user_in_half FROM viewed
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    count(DISTINCT user_in_half) AS active_users,
    count(DISTINCT user_in_half) FILTER (level = 'paid') AS paid_users,
    count(DISTINCT user_in_half) FILTER (level = 'free') AS free_users,
    count(*) FILTER (page = 'NextSong') AS total_listens,
    count(*) AS total_page_views,
    count(*) FILTER (status >= 400) AS total_errors,
    active_users - count(DISTINCT user_id) AS overcount
FROM halves
GROUP BY window_start
