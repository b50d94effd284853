WITH shown AS (
    SELECT unnest(['newest', 'complete']) AS kind,
        unnest([max(window_start), max(window_start) - INTERVAL 5 MINUTE]) AS window_start
    FROM sliding_kpis
    HAVING count(*) > 0
)
SELECT kind, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    coalesce(active_users, 0) AS total_listeners,
    coalesce(paid_users_ratio, 0) AS paid_users_ratio,
    coalesce(avg_duration, 0) AS avg_song_duration_seconds,
    coalesce(total_songs, 0) AS total_song
FROM shown LEFT JOIN sliding_kpis USING (window_start)
