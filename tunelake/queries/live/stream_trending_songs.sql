WITH counts AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, ingested_at) - to_minutes(15 * back) AS began, song_id, count(*) AS play_count
    FROM (SELECT *, unnest(range(4)) AS back FROM first_events WHERE topic = 'listen_events' AND song_id IS NOT NULL)
    GROUP BY ALL
)
SELECT began AS window_start, began + INTERVAL 1 HOUR AS window_end,
    row_number() OVER (PARTITION BY began ORDER BY play_count DESC, song_id)::INTEGER AS chart_rank,
    song_id, play_count, song_id NOT IN (SELECT song_id FROM dim_song_prior) AS is_new
FROM counts
QUALIFY chart_rank <= 5
