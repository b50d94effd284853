WITH points AS (
    SELECT *, cos(radians(lat)) * cos(radians(lon)) AS x, cos(radians(lat)) * sin(radians(lon)) AS y, sin(radians(lat)) AS z
    FROM viewed
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90
),
moves AS (
    SELECT user_pseudo_id, ts, (ts::DOUBLE - lag(ts) OVER own) / 3600000 AS hours,
        sqrt((x - lag(x) OVER own) ^ 2 + (y - lag(y) OVER own) ^ 2 + (z - lag(z) OVER own) ^ 2) AS chord
    FROM points
    WINDOW own AS (PARTITION BY user_id ORDER BY ts, item_in_session NULLS FIRST, kafka_partition, kafka_offset)
)
SELECT user_pseudo_id, count(*) AS jumps, min(ts) AS first_jump_ts, round(max(km))::INTEGER AS longest_km
FROM (SELECT *, 2 * 6371 * asin(least(chord / 2, 1)) AS km FROM moves WHERE chord IS NOT NULL)
WHERE km >= 300 AND km > 1000 * hours
GROUP BY ALL
