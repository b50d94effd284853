SELECT user_pseudo_id, count(*) FILTER (day < DATE '2025-03-24') AS past_views,
    NOT bool_or(day BETWEEN DATE '2025-03-24' AND DATE '2025-03-30') AS churned
FROM viewed
WHERE user_id IS NOT NULL
GROUP BY user_pseudo_id
HAVING past_views > 0
