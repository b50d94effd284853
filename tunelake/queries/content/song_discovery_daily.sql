SELECT day, count(*) AS plays,
    count(*) FILTER (of_song = 1) AS new_songs,
    count(*) FILTER (of_artist = 1) AS new_artists,
    count(*) FILTER (of_song = 1) / count(*) AS discovery_rate
FROM (
    SELECT day,
        row_number() OVER (PARTITION BY user_id, artist, song ORDER BY ingested_at) AS of_song,
        row_number() OVER (PARTITION BY user_id, artist ORDER BY ingested_at) AS of_artist
    FROM listened
    WHERE user_id IS NOT NULL AND song_id IS NOT NULL
)
GROUP BY day
