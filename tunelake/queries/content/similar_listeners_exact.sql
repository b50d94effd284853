WITH tastes AS (
    SELECT *, count(*) OVER (PARTITION BY user_pseudo_id) AS songs
    FROM (SELECT DISTINCT user_pseudo_id, artist, song FROM listened WHERE user_id IS NOT NULL AND song_id IS NOT NULL)
    QUALIFY songs >= 10
)
SELECT a.user_pseudo_id, a.songs, b.user_pseudo_id AS neighbour_id, count(*) / (a.songs + b.songs - count(*)) AS jaccard
FROM tastes a JOIN tastes b USING (artist, song)
GROUP BY a.user_pseudo_id, b.user_pseudo_id, a.songs, b.songs
