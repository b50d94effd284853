SELECT * EXCLUDE (page, method, status, artist, song, duration, device_type)
FROM parsed
WHERE topic IN ('auth_events', 'status_change_events')
