WITH days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM activity),
grid AS (SELECT unnest(['listen_events', 'page_view_events']) AS topic, day FROM days)
SELECT topic, day,
    count(kafka_offset) AS row_count,
    row_count - count(user_id) AS null_users,
    null_users / nullif(row_count, 0) AS null_rate,
    row_count >= 10 AND 100 * null_users <= 12 * row_count AS passed
FROM grid LEFT JOIN activity USING (topic, day)
GROUP BY topic, day
