WITH members AS (
    SELECT user_id, date_trunc('week', min(registered_at))::DATE AS cohort_week
    FROM viewed
    WHERE user_id IS NOT NULL AND year(registered_at) >= 1970
    GROUP BY user_id
),
cohorts AS (SELECT cohort_week, count(*) AS cohort_users FROM members GROUP BY ALL)
SELECT cohort_week, ((day - cohort_week) // 7)::INTEGER AS week_no, count(DISTINCT user_id) AS active_users,
    cohort_users, active_users / cohort_users AS retention
FROM viewed JOIN members USING (user_id) JOIN cohorts USING (cohort_week)
WHERE day >= cohort_week
GROUP BY cohort_week, week_no, cohort_users
