WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY ts, item_in_session NULLS FIRST, kafka_partition, kafka_offset) AS place
    FROM viewed
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
entered AS (
    SELECT user_id, min(place) AS one, arg_min(day, place) AS entry_day
    FROM placed WHERE page = 'NextSong' AND level = 'free' GROUP BY ALL
),
offered AS (
    SELECT user_id, min(place) AS two
    FROM placed JOIN entered USING (user_id) WHERE page = 'Upgrade' AND place > one GROUP BY ALL
),
bought AS (
    SELECT user_id, min(place) AS three
    FROM placed JOIN offered USING (user_id) WHERE page = 'Submit Upgrade' AND place > two GROUP BY ALL
),
played AS (
    SELECT user_id, min(place) AS four
    FROM placed JOIN bought USING (user_id) WHERE page = 'NextSong' AND level = 'paid' AND place > three GROUP BY ALL
)
SELECT entry_day, count(one) AS listened_free, count(two) AS saw_upgrade, count(three) AS upgraded,
    count(four) AS listened_paid, count(three) / count(one) AS conversion
FROM entered LEFT JOIN offered USING (user_id) LEFT JOIN bought USING (user_id) LEFT JOIN played USING (user_id)
GROUP BY entry_day
