WITH changes AS (
    SELECT user_pseudo_id, level, zip, gender, start_date FROM prior_users
    QUALIFY [level, zip, gender]
        IS DISTINCT FROM lag([level, zip, gender]) OVER (PARTITION BY user_pseudo_id ORDER BY start_date)
)
SELECT *, lead(start_date) OVER (PARTITION BY user_pseudo_id ORDER BY start_date) AS end_date,
    end_date IS NULL AS is_current
FROM changes
