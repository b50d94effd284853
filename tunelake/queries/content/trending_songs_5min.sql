WITH counts AS (SELECT window_start, song_id, count(*) AS plays FROM listened WHERE song_id IS NOT NULL GROUP BY ALL)
SELECT c.window_start,
    row_number() OVER (PARTITION BY c.window_start ORDER BY c.plays DESC, c.song_id)::INTEGER AS chart_rank,
    c.song_id, c.plays AS play_count, coalesce(p.plays, 0) AS previous_count,
    c.plays / sum(c.plays) OVER (PARTITION BY c.window_start) AS share
FROM counts c LEFT JOIN counts p ON p.song_id = c.song_id AND p.window_start = c.window_start - INTERVAL 5 MINUTE
QUALIFY chart_rank <= 5
