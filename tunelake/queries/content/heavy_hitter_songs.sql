SELECT week_start, song_id, count(*) AS plays, sum(count(*)) OVER (PARTITION BY week_start)::BIGINT AS week_plays
FROM (SELECT date_trunc('week', day)::DATE AS week_start, song_id FROM listened WHERE song_id IS NOT NULL)
GROUP BY week_start, song_id
QUALIFY 100 * plays >= week_plays
