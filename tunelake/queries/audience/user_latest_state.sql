SELECT user_pseudo_id, topic, ts, level, gender, state, masked_zip AS zip
FROM last_events
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY ts DESC NULLS LAST,
        list_position(['status_change_events', 'page_view_events', 'listen_events', 'auth_events'], topic),
        kafka_partition DESC, kafka_offset DESC
) = 1
