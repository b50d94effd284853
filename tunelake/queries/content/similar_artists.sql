WITH played AS (
    SELECT artist, session_id, count(*) OVER (PARTITION BY artist) AS sessions
    FROM (SELECT DISTINCT artist, session_id FROM listened WHERE session_id IS NOT NULL AND artist <> '')
),
pairs AS (
    SELECT a.artist, b.artist AS other_artist, count(*) AS shared_sessions,
        count(*) / (a.sessions + b.sessions - count(*)) AS jaccard
    FROM played a JOIN played b ON a.session_id = b.session_id AND a.artist <> b.artist
    GROUP BY a.artist, b.artist, a.sessions, b.sessions
    HAVING count(*) >= 2
)
SELECT artist, row_number() OVER (PARTITION BY artist ORDER BY jaccard DESC, other_artist)::INTEGER AS similar_rank,
    other_artist, shared_sessions, jaccard
FROM pairs
QUALIFY similar_rank <= 10
