SELECT * FROM dim_song_prior
UNION ALL
SELECT song_id, song, artist, duration
FROM listened ANTI JOIN dim_song_prior USING (song_id)
WHERE song_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY ingested_at, kafka_partition, kafka_offset) = 1
