WITH hours AS (
    SELECT time_bucket(INTERVAL 1 HOUR, ingested_at) AS hour_start, count(*) AS page_views,
        count(*) FILTER (status >= 400) AS errors
    FROM viewed
    GROUP BY ALL
)
SELECT h.hour_start, h.page_views, h.errors, h.errors / h.page_views AS error_rate,
    sum(p.errors) / sum(p.page_views) AS baseline_rate,
    coalesce(h.errors >= 5 AND h.errors * sum(p.page_views) > 3 * sum(p.errors) * h.page_views, false) AS is_spike
FROM hours h LEFT JOIN hours p ON p.hour_start >= h.hour_start - INTERVAL 24 HOUR AND p.hour_start < h.hour_start
GROUP BY h.hour_start, h.page_views, h.errors
