WITH marked AS (
    SELECT *, ingested_at > lag(ingested_at) OVER (PARTITION BY user_id ORDER BY ingested_at) + INTERVAL 30 MINUTE AS opens
    FROM first_events
    WHERE topic = 'listen_events' AND user_id IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ingested_at) AS sitting FROM marked)
SELECT user_pseudo_id, min(ingested_at) AS first_at, max(ingested_at) AS last_at, count(*) AS plays,
    coalesce(sum(duration), 0) AS listen_duration
FROM numbered
GROUP BY user_pseudo_id, sitting
