WITH changes AS (
    SELECT *, CASE WHEN auth = 'Cancelled' THEN 'gone' WHEN lower(trim(level, ' ')) IN ('paid', 'free')
        THEN lower(trim(level, ' ')) END AS became
    FROM last_events
    WHERE topic = 'status_change_events' AND user_id IS NOT NULL AND became IS NOT NULL
),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM changes),
states AS (
    SELECT user_pseudo_id, became, day AS since, ingested_at, kafka_partition, kafka_offset FROM changes
    UNION ALL SELECT user_pseudo_id, level, DATE '-infinity', start_date, 0, 0 FROM prior_users
),
paying AS (
    SELECT day
    FROM days JOIN states ON since <= day
    QUALIFY became = 'paid' AND row_number() OVER (
        PARTITION BY day, user_pseudo_id ORDER BY since DESC, ingested_at DESC, kafka_partition DESC, kafka_offset DESC) = 1
)
SELECT d.day, count(*) FILTER (became = 'paid') AS upgrades, count(*) FILTER (became = 'free') AS downgrades,
    count(*) FILTER (became = 'gone') AS cancellations, (SELECT count(*) FROM paying p WHERE p.day = d.day) AS paid_users
FROM days d LEFT JOIN changes c ON c.day = d.day
GROUP BY d.day
