SELECT alarms.engine_id, window_end AS alarm_at, mean AS avg_health_score,
       last(metric_value ORDER BY ts, point_id) FILTER (metric_name = 'ExhaustTemperature') AS temperature_exhaust,
       last(metric_value ORDER BY ts, point_id) FILTER (metric_name = 'LubeOilPressure') AS pressure_lube,
       last(metric_value ORDER BY ts, point_id) FILTER (metric_name = 'VibrationRMS') AS vibration_rms,
       last(metric_value ORDER BY ts, point_id) FILTER (metric_name = 'EngineRPM') AS rpm
FROM (
    FROM point_windows QUALIFY is_low AND NOT lag(is_low, 1, false) OVER (PARTITION BY engine_id ORDER BY window_end)
) AS alarms
LEFT JOIN points ON points.engine_id = alarms.engine_id AND ts >= window_end - INTERVAL 1 HOUR AND ts < window_end
GROUP BY 1, 2, 3
