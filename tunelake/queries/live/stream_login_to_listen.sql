SELECT a.kafka_partition, a.kafka_offset, a.session_id, a.ingested_at AS login_at,
    count(l.ingested_at) AS listens, min(l.ingested_at) AS first_listen_at
FROM (SELECT * FROM first_events WHERE topic = 'auth_events' AND success) a
LEFT JOIN (SELECT * FROM first_events WHERE topic = 'listen_events') l
    ON l.user_id = a.user_id AND l.session_id = a.session_id
    AND l.ingested_at BETWEEN a.ingested_at AND a.ingested_at + INTERVAL 10 MINUTE
WHERE a.user_id IS NOT NULL AND a.session_id IS NOT NULL
GROUP BY ALL
