SELECT c.kafka_partition, c.kafka_offset, c.user_pseudo_id, c.ingested_at AS changed_at, c.auth, c.level,
    count(*) FILTER (l.ingested_at < c.ingested_at) AS plays_before,
    count(*) FILTER (l.ingested_at >= c.ingested_at) AS plays_after,
    coalesce(sum(l.duration) FILTER (l.ingested_at < c.ingested_at), 0) AS duration_before,
    coalesce(sum(l.duration) FILTER (l.ingested_at >= c.ingested_at), 0) AS duration_after
FROM (SELECT * FROM last_events WHERE topic = 'status_change_events' AND user_id IS NOT NULL) c
LEFT JOIN listened l ON l.user_id = c.user_id
    AND l.ingested_at >= c.ingested_at - INTERVAL 168 HOUR AND l.ingested_at < c.ingested_at + INTERVAL 168 HOUR
GROUP BY ALL
