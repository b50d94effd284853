SELECT 'gold' AS namespace, 'dim_user' AS table_name,
    'user_pseudo_id,level,zip,gender,start_date,end_date,is_current' AS column_names, count(*) AS row_count
FROM dim_user_prior
UNION ALL
SELECT 'gold', 'dim_song', 'song_id,song_name,artist_name,song_duration', count(*) FROM dim_song_prior
UNION ALL
SELECT 'metadata', 'job_run_history',
    'bucket_name,table_name,min_timestamp,max_timestamp,row_count,status,error_message,processed_at', count(*)
FROM job_run_history
UNION ALL
SELECT 'gold', 'fact_user_activity_5min',
    'window_start,window_end,user_pseudo_id,songs_played,listen_duration,page_views', 0
UNION ALL
SELECT 'gold', 'fact_platform_health_5min',
    'window_start,window_end,active_users,paid_users,free_users,total_listens,total_page_views,total_errors', 0
UNION ALL
SELECT 'gold', 'fact_top_content_5min', 'window_start,window_end,song_id,play_count', 0
