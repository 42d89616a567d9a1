SELECT *, if(metric_name = 'AnomalyCount', 'Count', 'None') AS unit
FROM (
    SELECT engine_id, run_id, sum(hundredths) / (100 * count(*)) AS HealthScore, min(health_score) AS HealthScoreMin,
           (count(*) FILTER (fault_injected))::DOUBLE AS AnomalyCount,
           last(temperature_exhaust ORDER BY ts, reading_id) AS ExhaustTemperatureLast,
           last(pressure_lube ORDER BY ts, reading_id) AS LubeOilPressureLast,
           last(vibration_rms ORDER BY ts, reading_id) AS VibrationRMSLast,
           last(rpm ORDER BY ts, reading_id) AS EngineRPMLast
    FROM scored WHERE ts IS NOT NULL GROUP BY engine_id, run_id
) UNPIVOT (metric_value FOR metric_name IN (COLUMNS(* EXCLUDE (engine_id, run_id))))
