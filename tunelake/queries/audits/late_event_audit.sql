WITH measured AS (
    SELECT topic, day,
        max(ts::HUGEINT) OVER (
            PARTITION BY topic ORDER BY epoch_us(ingested_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - ts AS lateness
    FROM first_events
    WHERE topic IN ('listen_events', 'page_view_events') AND ts IS NOT NULL
)
SELECT topic, day, allowance_seconds, count(*) AS messages,
    count(*) FILTER (lateness > 1000 * allowance_seconds) AS late_messages, late_messages / count(*) AS late_share
FROM (SELECT *, unnest([60, 600, 3600, 86400]) AS allowance_seconds FROM measured)
GROUP BY topic, day, allowance_seconds
