SELECT user_pseudo_id, count(*) AS page_views, count(DISTINCT day)::INTEGER AS active_days,
    count(*) FILTER (page = 'NextSong') / count(*) AS song_share, count(*) FILTER (level = 'paid') / count(*) AS paid_share
FROM viewed
WHERE user_id IS NOT NULL
GROUP BY user_pseudo_id
