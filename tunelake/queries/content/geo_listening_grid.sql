WITH placed AS (
    SELECT *, count(*) OVER (PARTITION BY masked_lon, masked_lat, artist) AS artist_plays
    FROM listened
    WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
)
SELECT masked_lon AS lon, masked_lat AS lat, count(*) AS plays, count(DISTINCT user_id) AS listeners,
    count(*) FILTER (level = 'paid') / count(*) AS paid_share,
    first(artist ORDER BY artist_plays DESC, artist) FILTER (artist IS NOT NULL) AS top_artist
FROM placed
GROUP BY masked_lon, masked_lat
