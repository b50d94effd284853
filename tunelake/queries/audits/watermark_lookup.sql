SELECT bucket_name, table_name,
    coalesce(reached, TIMESTAMP '1900-02-03') AS watermark,
    CASE WHEN reached IS NOT NULL THEN processed_at END AS logged_at,
    reached IS NULL AS is_default
FROM runs
QUALIFY row_number() OVER (
    PARTITION BY bucket_name, table_name ORDER BY reached IS NULL, processed_at DESC, reached DESC) = 1
