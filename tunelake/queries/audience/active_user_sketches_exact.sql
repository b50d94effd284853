WITH periods AS (
    SELECT user_id, level, unnest(['day', 'week', 'total']) AS grain,
        unnest([day, date_trunc('week', day)::DATE, NULL]) AS period_start
    FROM viewed
    WHERE user_id IS NOT NULL
)
SELECT grain, period_start, segment, count(*) AS page_views, count(DISTINCT user_id) AS users
FROM (
    SELECT *, 'all' AS segment FROM periods
    UNION ALL SELECT *, level FROM periods WHERE level IN ('paid', 'free')
)
GROUP BY ALL
