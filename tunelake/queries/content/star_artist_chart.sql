WITH named AS (
    SELECT date_trunc('week', day)::DATE AS week_start, song_id,
        coalesce(artist_name, first(artist) OVER (
            PARTITION BY song_id ORDER BY ingested_at, kafka_partition, kafka_offset)) AS artist_name
    FROM listened LEFT JOIN dim_song_prior USING (song_id)
    WHERE song_id IS NOT NULL
),
ranked AS (
    SELECT week_start,
        row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, artist_name)::INTEGER AS chart_rank,
        artist_name, count(*) AS plays, count(DISTINCT song_id) AS songs
    FROM named
    GROUP BY week_start, artist_name
)
SELECT r.*, p.chart_rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.artist_name = r.artist_name AND p.week_start = r.week_start - 7
WHERE r.chart_rank <= 20
