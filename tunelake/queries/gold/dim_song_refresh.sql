SELECT * FROM dim_song_prior ANTI JOIN listened USING (song_id)
UNION ALL
SELECT song_id, song, artist, duration
FROM listened
WHERE song_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY ingested_at DESC, kafka_partition DESC, kafka_offset DESC) = 1
