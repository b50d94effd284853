SELECT user_pseudo_id, song_id, bool_or(day < DATE '2025-03-24') AS heard_before, bool_or(day >= DATE '2025-03-24') AS heard_after
FROM listened
WHERE user_id IS NOT NULL AND song_id IS NOT NULL
GROUP BY ALL
