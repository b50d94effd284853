SELECT topic,
    count(*) FILTER (is_sound) AS valid_count,
    count(*) FILTER (NOT is_sound) AS dlq_count,
    100 * dlq_count / count(*) AS error_rate,
    100 * dlq_count > 5 * count(*) AS alert,
    100 * dlq_count > 20 * count(*) AS blocks_run
FROM judged_activity
WHERE ingested_at >= (SELECT max(ingested_at) FROM messages) - INTERVAL 1 HOUR
GROUP BY topic
