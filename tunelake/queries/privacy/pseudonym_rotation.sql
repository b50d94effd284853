SELECT sha256(user_id::VARCHAR || 'next_salt') AS user_pseudo_id, level, zip, gender, start_date, end_date, is_current
FROM prior_users
JOIN (SELECT user_id FROM prior_vault EXCEPT SELECT user_id FROM erased)
    ON prior_users.user_pseudo_id = sha256(user_id::VARCHAR || 'demo_salt')
