WITH plays AS (
    SELECT ts AS began, ts + 1000 * floor(duration)::BIGINT AS ended
    FROM listened
    WHERE year(happened_at) BETWEEN 1970 AND 9998 AND duration BETWEEN 1 AND 86400
),
pieces AS (
    SELECT hour_ms, greatest(began, hour_ms) AS began, least(ended, hour_ms + 3600000) AS ended
    FROM (SELECT *, unnest(range(began // 3600000 * 3600000, ended, 3600000)) AS hour_ms FROM plays)
),
peaks AS (
    SELECT s.hour_ms, s.began, count(*) AS playing
    FROM (SELECT DISTINCT hour_ms, began FROM pieces) s
    JOIN pieces p ON p.hour_ms = s.hour_ms AND p.began <= s.began AND s.began < p.ended
    GROUP BY s.hour_ms, s.began
    QUALIFY row_number() OVER (PARTITION BY s.hour_ms ORDER BY count(*) DESC, s.began) = 1
)
SELECT make_timestamp(hour_ms * 1000) AS hour_start, playing AS peak_plays, make_timestamp(began * 1000) AS peak_at,
    played_ms
FROM peaks JOIN (SELECT hour_ms, sum(ended - began)::BIGINT AS played_ms FROM pieces GROUP BY ALL) USING (hour_ms)
