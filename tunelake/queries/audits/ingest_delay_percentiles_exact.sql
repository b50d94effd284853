SELECT topic, day, list_sort(list(epoch_us(ingested_at) // 1000 - ts)) AS delays
FROM first_events
WHERE ts >= 0
GROUP BY ALL
