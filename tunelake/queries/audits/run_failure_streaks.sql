WITH numbered AS (
    SELECT *, count(*) FILTER (status = 'SUCCESS') OVER (
        PARTITION BY bucket_name, table_name ORDER BY processed_at DESC, status DESC) AS successes_to_come
    FROM (SELECT DISTINCT bucket_name, table_name, processed_at, status FROM runs WHERE status IN ('SUCCESS', 'FAILED'))
)
SELECT bucket_name, table_name,
    min(processed_at) FILTER (status = 'FAILED') AS first_failed_at,
    max(processed_at) FILTER (status = 'FAILED') AS last_failed_at,
    count(*) FILTER (status = 'FAILED') AS failures,
    max(processed_at) FILTER (status = 'SUCCESS') AS recovered_at
FROM numbered
GROUP BY bucket_name, table_name, successes_to_come
HAVING failures > 0
