SELECT engine_id, window_start, if(is_low, 'ALARM', 'OK') AS new_state, readings, avg_health_score
FROM score_windows
QUALIFY is_low <> lag(is_low, 1, false) OVER (PARTITION BY engine_id ORDER BY window_start)
