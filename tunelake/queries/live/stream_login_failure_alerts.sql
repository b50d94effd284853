WITH failures AS (
    SELECT session_id, ingested_at,
        count(*) OVER (
            PARTITION BY session_id ORDER BY epoch_us(ingested_at) RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW
        ) AS lately
    FROM first_events
    WHERE topic = 'auth_events' AND NOT success AND session_id IS NOT NULL
)
SELECT session_id,
    min(ingested_at) FILTER (lately >= 5) AS alert_at,
    arg_min(lately, ingested_at) FILTER (lately >= 5) AS failures_at_alert,
    count(*) AS total_failures
FROM failures
GROUP BY session_id
HAVING max(lately) >= 5
