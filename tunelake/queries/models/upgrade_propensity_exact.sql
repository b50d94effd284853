SELECT user_pseudo_id,
    count(*) FILTER (page = 'Submit Upgrade' AND day BETWEEN DATE '2025-03-24' AND DATE '2025-03-30') > 0 AS upgraded
FROM viewed
WHERE user_id IS NOT NULL
GROUP BY user_pseudo_id
HAVING last(level ORDER BY ingested_at, kafka_partition, kafka_offset) FILTER (day < DATE '2025-03-24') = 'free'
