WITH stays AS (
    SELECT user_pseudo_id, session_id, min(ts) AS began, max(ts) AS ended
    FROM listened
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT a.user_pseudo_id, a.began, count(*) > 1 AS is_shared, count(*) FILTER (b.began <= a.began) AS at_start
    FROM stays a JOIN stays b ON a.user_pseudo_id = b.user_pseudo_id AND a.began <= b.ended AND b.began <= a.ended
    GROUP BY a.user_pseudo_id, a.session_id, a.began
)
SELECT user_pseudo_id, count(*) AS sessions, count(*) FILTER (is_shared) AS overlapping_sessions,
    max(at_start) AS peak_sessions, first(began ORDER BY at_start DESC, began) AS first_peak_ts
FROM compared
GROUP BY user_pseudo_id
HAVING bool_or(is_shared)
