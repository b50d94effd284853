WITH gaps AS (
    SELECT song_id, duration, lead(ts::HUGEINT) OVER (
        PARTITION BY session_id ORDER BY ts, item_in_session NULLS FIRST, kafka_partition, kafka_offset) - ts AS gap
    FROM listened
    WHERE session_id IS NOT NULL AND ts IS NOT NULL
)
SELECT song_id, count(*) AS judged_plays, count(*) FILTER (gap < 500 * duration) AS skips,
    skips / judged_plays AS skip_rate, avg(least(gap / (1000 * duration), 1)) AS mean_completion
FROM gaps
WHERE gap IS NOT NULL AND song_id IS NOT NULL AND duration BETWEEN 1 AND 86400
GROUP BY song_id
