WITH RECURSIVE steps AS (
    SELECT lag(song_id) OVER (
        PARTITION BY session_id ORDER BY ts, item_in_session NULLS FIRST, kafka_partition, kafka_offset) AS came_from,
        song_id
    FROM listened
    WHERE session_id IS NOT NULL AND ts IS NOT NULL AND song_id IS NOT NULL
),
moves AS (
    SELECT came_from, song_id AS went_to, count(*) / sum(count(*)) OVER (PARTITION BY came_from) AS share
    FROM steps
    WHERE came_from <> song_id
    GROUP BY came_from, song_id
),
songs AS (SELECT song_id, count(*) FILTER (came_from <> song_id) AS moves_in FROM steps GROUP BY song_id),
-- Each song also sends itself nothing, which keeps it in every step and carries what it spreads evenly.
routes AS (
    SELECT came_from, went_to, share, 0 AS spread FROM moves
    UNION ALL SELECT song_id, song_id, 0, (song_id NOT IN (SELECT came_from FROM moves))::INTEGER FROM songs
),
scores (step, song_id, score) AS (
    SELECT 0, song_id, 1 / count(*) OVER () FROM songs
    UNION ALL
    SELECT step + 1, went_to,
        0.85 * sum(score * share) + (0.15 + 0.85 * sum(sum(score * spread)) OVER ()) / count(*) OVER ()
    FROM scores JOIN routes ON came_from = song_id
    WHERE step < 10
    GROUP BY step, went_to
)
SELECT song_id, score, moves_in FROM scores JOIN songs USING (song_id) WHERE step = 10
