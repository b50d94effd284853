WITH favourites AS (
    SELECT user_id, artist AS top_artist, count(*) AS artist_plays
    FROM listened
    WHERE artist IS NOT NULL
    GROUP BY user_id, artist
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist) = 1
),
streaks AS (
    SELECT user_id, count(DISTINCT day) AS length
    FROM (SELECT *, day - dense_rank() OVER (PARTITION BY user_id ORDER BY day)::INTEGER AS streak FROM listened)
    GROUP BY user_id, streak
)
SELECT user_pseudo_id, count(*) AS plays, coalesce(sum(duration), 0) AS listen_duration,
    count(DISTINCT (artist, song)) FILTER (song_id IS NOT NULL) AS songs,
    count(DISTINCT day)::INTEGER AS active_days, longest_streak, top_artist, coalesce(artist_plays, 0) AS top_artist_plays
FROM listened
JOIN (SELECT user_id, max(length)::INTEGER AS longest_streak FROM streaks GROUP BY ALL) USING (user_id)
LEFT JOIN favourites USING (user_id)
GROUP BY ALL
