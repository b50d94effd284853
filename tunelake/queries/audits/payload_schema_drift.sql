WITH entries AS (
    SELECT topic, ingested_at, entry.key AS json_key,
        CASE entry.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
            WHEN 'DOUBLE' THEN 'number' ELSE lower(entry.type) END AS json_kind
    FROM (SELECT *, row_number() OVER () AS delivery FROM messages WHERE body IS NOT NULL), json_each(body) AS entry
    QUALIFY row_number() OVER (PARTITION BY delivery, entry.key ORDER BY entry.id DESC) = 1
)
SELECT topic, json_key, json_kind, count(*) AS deliveries, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
    CASE
        WHEN json_key IN ('ts', 'sessionId', 'level', 'itemInSession', 'city', 'zip', 'state', 'userAgent', 'lon',
            'lat', 'userId', 'lastName', 'firstName', 'gender', 'registration')
            THEN topic IN ('listen_events', 'page_view_events', 'auth_events', 'status_change_events')
        WHEN json_key = 'auth' THEN topic IN ('listen_events', 'page_view_events', 'status_change_events')
        WHEN json_key = 'success' THEN topic = 'auth_events'
        WHEN json_key IN ('page', 'method', 'status') THEN topic = 'page_view_events'
        WHEN json_key IN ('artist', 'song', 'duration') THEN topic IN ('listen_events', 'page_view_events')
        ELSE false
    END AS declared
FROM entries
GROUP BY topic, json_key, json_kind
