SELECT hour_start, count(ingested_at) AS actual_views
FROM range(TIMESTAMP '2025-03-03', TIMESTAMP '2025-03-31', INTERVAL 1 HOUR) AS hours (hour_start)
LEFT JOIN viewed ON time_bucket(INTERVAL 1 HOUR, ingested_at) = hour_start
GROUP BY hour_start
