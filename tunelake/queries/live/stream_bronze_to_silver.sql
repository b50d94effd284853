SELECT kafka_partition, kafka_offset, ingested_at, happened_at AS ts, session_id, auth, level, item_in_session,
    city, masked_zip AS zip, state, user_agent, masked_lon AS lon, masked_lat AS lat, user_pseudo_id, gender,
    registered_at AS registration, artist, song, duration
FROM first_events
WHERE topic = 'listen_events'
