SELECT *, 'None' AS unit
FROM (
    SELECT reading_id, engine_id, coalesce(ts, received_at) AS ts, health_score AS HealthScore,
           temperature_exhaust AS ExhaustTemperature, pressure_lube AS LubeOilPressure,
           vibration_rms AS VibrationRMS, rpm AS EngineRPM
    FROM scored
) UNPIVOT (metric_value FOR metric_name IN (HealthScore, ExhaustTemperature, LubeOilPressure, VibrationRMS, EngineRPM))
