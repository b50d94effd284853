WITH active AS (
    SELECT DISTINCT user_id, date_trunc('week', day)::DATE AS week_start FROM viewed WHERE user_id IS NOT NULL
),
compared AS (
    SELECT week_start, coalesce(is_here, false) AS is_here, coalesce(was_here, false) AS was_here,
        week_start = min(week_start) OVER (PARTITION BY user_id) AS is_first
    FROM (SELECT *, true AS is_here FROM active)
    FULL JOIN (SELECT user_id, week_start + 7 AS week_start, true AS was_here FROM active) USING (user_id, week_start)
)
SELECT week_start,
    count(*) FILTER (is_here) AS active_users,
    count(*) FILTER (is_first) AS new_users,
    count(*) FILTER (is_here AND was_here) AS retained_users,
    count(*) FILTER (NOT was_here AND NOT is_first) AS returned_users,
    count(*) FILTER (NOT is_here) AS lapsed_users
FROM compared
WHERE week_start <= (SELECT max(week_start) FROM active)
GROUP BY ALL
