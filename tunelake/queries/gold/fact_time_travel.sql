SELECT version, day, count(DISTINCT (window_start, song_id)) AS fact_rows, count(*) AS plays
FROM listened
JOIN (VALUES (1, TIMESTAMP '2025-03-12 19:02:30'), (2, TIMESTAMP '2025-03-22 19:02:30'), (3, TIMESTAMP 'infinity'))
    AS versions (version, cut) ON ingested_at < cut
WHERE song_id IS NOT NULL
GROUP BY ALL
