WITH RECURSIVE moves AS (
    SELECT page, leads_to, count(*) AS times
    FROM (
        SELECT page, lead(page) OVER (
            PARTITION BY session_id ORDER BY ts, item_in_session NULLS FIRST, kafka_partition, kafka_offset) AS leads_to
        FROM viewed
        WHERE session_id IS NOT NULL AND ts IS NOT NULL AND page IS NOT NULL
    )
    GROUP BY ALL
),
shares AS (SELECT *, times / sum(times) OVER (PARTITION BY page) AS share FROM moves WHERE page <> 'Submit Upgrade'),
-- The chance of first reaching the upgrade in exactly so many moves, until it is negligible.
arrivals (page, chance) AS (
    SELECT 'Submit Upgrade', 1::DOUBLE
    UNION ALL
    SELECT s.page, sum(share * chance)
    FROM arrivals a JOIN shares s ON s.leads_to = a.page
    GROUP BY s.page
    HAVING sum(share * chance) > 1e-16
)
SELECT page, sum(times)::BIGINT AS views,
    (SELECT coalesce(sum(chance), 0) FROM arrivals a WHERE a.page = moves.page) AS upgrade_chance
FROM moves
GROUP BY page
