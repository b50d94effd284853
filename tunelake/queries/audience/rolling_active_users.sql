WITH active AS (
    SELECT DISTINCT user_id, day AS seen, min(day) OVER (PARTITION BY user_id) AS first_seen
    FROM viewed
    WHERE user_id IS NOT NULL
),
days AS (SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS day FROM active)
SELECT day,
    count(DISTINCT user_id) FILTER (seen = day) AS daily_users,
    count(DISTINCT user_id) FILTER (seen > day - 7) AS weekly_users,
    count(DISTINCT user_id) AS monthly_users,
    count(DISTINCT user_id) FILTER (first_seen = day) AS new_users,
    daily_users / nullif(monthly_users, 0) AS stickiness
FROM days LEFT JOIN active ON seen > day - 28 AND seen <= day
GROUP BY day
