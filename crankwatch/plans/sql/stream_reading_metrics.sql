SELECT engine_id, metric_name, hour_start, count(*) AS sample_count, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT engine_id, date_trunc('hour', ts) AS hour_start, health_score AS HealthScore,
           temperature_exhaust AS ExhaustTemperature, pressure_lube AS LubeOilPressure,
           vibration_rms AS VibrationRMS, rpm AS EngineRPM
    FROM scored WHERE ts IS NOT NULL AND first_copy
) UNPIVOT (value FOR metric_name IN (HealthScore, ExhaustTemperature, LubeOilPressure, VibrationRMS, EngineRPM))
GROUP BY ALL
