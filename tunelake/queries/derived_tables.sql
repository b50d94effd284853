-- Derived tables that every query's SQL may use. All timestamps in them are UTC without a zone.
WITH
-- The rows of the four bronze tables, with the keys and masks that later layers derive.
deliveries AS (
    SELECT *,
        ingested_at::DATE AS day,
        time_bucket(INTERVAL 5 MINUTE, ingested_at) AS window_start,
        sha256(user_id::VARCHAR || 'demo_salt') AS user_pseudo_id,
        md5(artist || '||' || song) AS song_id,
        left(zip, 3) || '**' AS masked_zip,
        round(lon, 1) + 0 AS masked_lon,
        round(lat, 1) + 0 AS masked_lat,
        CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamp(ts * 1000) END AS happened_at,
        CASE WHEN registration BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamp(registration * 1000) END AS registered_at
    FROM (
        SELECT * REPLACE (make_timestamp(epoch_us(ingested_at)) AS ingested_at)
        FROM (
            SELECT 'page_view_events' AS topic, * FROM page_view_events
            UNION ALL BY NAME SELECT 'listen_events' AS topic, * FROM listen_events
            UNION ALL BY NAME SELECT 'auth_events' AS topic, * FROM auth_events
            UNION ALL BY NAME SELECT 'status_change_events' AS topic, * FROM status_change_events
        )
    )
),
-- One row per message: batch jobs keep its last delivery, streams its first.
last_events AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY ingested_at DESC) = 1
),
first_events AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY ingested_at) = 1
),
listened AS (SELECT * FROM last_events WHERE topic = 'listen_events'),
viewed AS (SELECT * FROM last_events WHERE topic = 'page_view_events'),
activity AS (SELECT * FROM last_events WHERE topic IN ('listen_events', 'page_view_events')),
prior_users AS (
    SELECT * REPLACE (make_timestamp(epoch_us(start_date)) AS start_date, make_timestamp(epoch_us(end_date)) AS end_date)
    FROM dim_user_prior
),
prior_vault AS (SELECT * REPLACE (make_timestamp(epoch_us(updated_at)) AS updated_at) FROM pii_mapping_prior),
erased AS (SELECT DISTINCT user_id FROM privacy_requests WHERE kind = 'erase' AND user_id IS NOT NULL),
-- The run history, with the end of each successful run's range where it is a valid time.
runs AS (
    SELECT * REPLACE (make_timestamp(epoch_us(processed_at)) AS processed_at),
        CASE WHEN status = 'SUCCESS' AND max_timestamp >= '0001'
            AND regexp_full_match(max_timestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN try_cast(max_timestamp AS TIMESTAMP) END AS reached
    FROM job_run_history
),
-- Raw messages, with the JSON object that the payload begins with (nested three deep at most).
messages AS (
    SELECT * EXCLUDE (head), CASE WHEN json_valid(head) THEN head END AS body
    FROM (
        SELECT topic, kafka_partition, kafka_offset, payload,
            make_timestamp(epoch_us(produced_at)) AS produced_at,
            make_timestamp(epoch_us(ingested_at)) AS ingested_at,
            regexp_extract(payload, replace('^\s*\{(?:T|\{(?:T|\{(?:T)*\})*\})*\}', 'T', '[^{}"]|"(?:[^"\\]|\\.)*"')) AS head
        FROM topic_messages
    )
),
-- The values of each message's declared number and boolean fields, as JSON text.
typed_values AS (
    SELECT *,
        [body -> 'ts', body -> 'sessionId', body -> 'userId', body -> 'registration']::VARCHAR[] AS longs,
        [body -> 'itemInSession', CASE WHEN topic = 'page_view_events' THEN body -> 'status' END]::VARCHAR[] AS ints,
        [body -> 'lon', body -> 'lat',
            CASE WHEN topic IN ('listen_events', 'page_view_events') THEN body -> 'duration' END]::VARCHAR[] AS doubles,
        CASE WHEN topic = 'auth_events' THEN (body -> 'success')::VARCHAR END AS flag
    FROM messages
),
judged AS (
    SELECT *,
        coalesce(regexp_full_match(payload, '\s*'), true) OR (
            body IS NOT NULL
            AND len([v FOR v IN longs IF v <> 'null'
                AND NOT (regexp_full_match(v, '-?\d+') AND try_cast(v AS BIGINT) IS NOT NULL)]) = 0
            AND len([v FOR v IN ints IF v <> 'null'
                AND NOT (regexp_full_match(v, '-?\d+') AND try_cast(v AS INTEGER) IS NOT NULL)]) = 0
            AND len([v FOR v IN doubles IF v <> 'null' AND NOT regexp_matches(v, '^-?\d')]) = 0
            AND coalesce(flag, 'null') IN ('null', 'true', 'false')
        ) AS is_sound
    FROM typed_values
),
judged_activity AS (SELECT * FROM judged WHERE topic IN ('listen_events', 'page_view_events')),
-- The sound deliveries, typed.
parsed AS (
    SELECT topic, kafka_partition, kafka_offset, ingested_at,
        try_cast(body ->> 'ts' AS BIGINT) AS ts,
        try_cast(body ->> 'sessionId' AS BIGINT) AS session_id,
        CASE WHEN topic <> 'auth_events' THEN body ->> 'auth' END AS auth,
        body ->> 'level' AS level,
        try_cast(body ->> 'itemInSession' AS INTEGER) AS item_in_session,
        body ->> 'city' AS city,
        body ->> 'zip' AS zip,
        body ->> 'state' AS state,
        body ->> 'userAgent' AS user_agent,
        try_cast(body ->> 'lon' AS DOUBLE) AS lon,
        try_cast(body ->> 'lat' AS DOUBLE) AS lat,
        try_cast(body ->> 'userId' AS BIGINT) AS user_id,
        body ->> 'lastName' AS last_name,
        body ->> 'firstName' AS first_name,
        body ->> 'gender' AS gender,
        try_cast(body ->> 'registration' AS BIGINT) AS registration,
        CASE WHEN topic = 'auth_events' THEN try_cast(body ->> 'success' AS BOOLEAN) END AS success,
        CASE WHEN topic = 'page_view_events' THEN body ->> 'page' END AS page,
        CASE WHEN topic = 'page_view_events' THEN body ->> 'method' END AS method,
        CASE WHEN topic = 'page_view_events' THEN try_cast(body ->> 'status' AS INTEGER) END AS status,
        body ->> 'artist' AS artist,
        body ->> 'song' AS song,
        try_cast(body ->> 'duration' AS DOUBLE) AS duration,
        body ->> 'deviceType' AS device_type
    FROM judged
    WHERE is_sound
),
parsed_activity AS (
    SELECT * FROM parsed
    WHERE topic IN ('listen_events', 'page_view_events')
    QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY ingested_at DESC) = 1
),
-- Exact listening figures for every five-minute window that starts at a multiple of 30 seconds.
sliding_kpis AS (
    SELECT time_bucket(INTERVAL 30 SECOND, ingested_at) - to_seconds(30 * back) AS window_start,
        count(*) AS plays,
        avg(CASE WHEN regexp_full_match(body ->> 'duration', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN try_cast(body ->> 'duration' AS DOUBLE) END) AS avg_duration,
        100 * count(*) FILTER (lower(trim(body ->> 'level', ' ')) = 'paid') / count(*) AS paid_users_ratio,
        count(DISTINCT body ->> 'userId') AS active_users,
        count(DISTINCT body ->> 'song') AS total_songs
    FROM (SELECT *, unnest(range(10)) AS back FROM messages WHERE topic = 'listen_events')
    GROUP BY ALL
)
