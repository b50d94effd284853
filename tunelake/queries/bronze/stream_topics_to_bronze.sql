SELECT * EXCLUDE (success, device_type) FROM parsed WHERE topic IN ('listen_events', 'page_view_events')
