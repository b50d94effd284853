SELECT masked_zip AS zip, masked_lon AS lon, masked_lat AS lat, gender,
    count(DISTINCT user_id) AS users, count(*) AS event_count, users < 5 AS at_risk
FROM viewed
WHERE user_id IS NOT NULL
GROUP BY masked_zip, masked_lon, masked_lat, gender
