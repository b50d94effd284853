SELECT kafka_partition, kafka_offset, user_pseudo_id, ingested_at AS changed_at,
    lag(tidy) OVER (PARTITION BY user_id ORDER BY ingested_at, ts NULLS FIRST, kafka_partition, kafka_offset) AS old_level,
    tidy AS new_level
FROM (SELECT *, lower(trim(level, ' ')) AS tidy FROM first_events)
WHERE topic = 'page_view_events' AND user_id IS NOT NULL AND tidy IN ('free', 'paid')
QUALIFY old_level <> new_level
