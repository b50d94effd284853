WITH spellings AS (
    SELECT artist, song, song_id, count(*) AS plays FROM listened WHERE song_id IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (plain),
    first(song_id) OVER (PARTITION BY plain ORDER BY plays DESC, artist, song) AS main_song_id,
    sum(plays) OVER (PARTITION BY plain)::BIGINT AS group_plays
FROM (
    SELECT *, [regexp_replace(trim(lower(nfc_normalize(tag)), ' '), ' +', ' ', 'g') FOR tag IN [artist, song]] AS plain
    FROM spellings
)
QUALIFY count(*) OVER (PARTITION BY plain) > 1
