SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, * EXCLUDE (window_start) FROM sliding_kpis
