WITH agents AS (
    SELECT user_id, status,
        regexp_extract(replace(user_agent, '"', ''), '^([A-Za-z]+)/(\d+)\.\d+ \([^;()]*; ([A-Za-z]+)\)',
            ['client', 'major', 'device']) AS agent
    FROM viewed
)
SELECT coalesce(nullif(agent.client, ''), 'unknown') AS client,
    coalesce(nullif(agent.major, ''), 'unknown') AS major_version,
    coalesce(nullif(agent.device, ''), 'unknown') AS device,
    count(*) AS page_views, count(DISTINCT user_id) AS users, count(*) FILTER (status >= 400) AS errors,
    errors / page_views AS error_rate
FROM agents
GROUP BY 1, 2, 3
