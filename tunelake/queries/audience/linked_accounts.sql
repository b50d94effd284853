WITH RECURSIVE visits AS (
    SELECT DISTINCT user_pseudo_id, session_id
    FROM last_events
    WHERE topic IN ('page_view_events', 'auth_events') AND user_id IS NOT NULL
),
links AS (SELECT DISTINCT a.user_pseudo_id AS one, b.user_pseudo_id AS another FROM visits a JOIN visits b USING (session_id)),
reachable (user_pseudo_id, other) AS (
    SELECT user_pseudo_id, user_pseudo_id FROM visits
    UNION
    SELECT user_pseudo_id, another FROM reachable JOIN links ON other = one
)
SELECT user_pseudo_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
