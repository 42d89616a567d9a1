SELECT reading_id, engine_id, ts, by_sensor.* EXCLUDE (item), penalty, health_score, health_status
FROM scored JOIN (
    SELECT item,
           max(score) FILTER (sensor = 'rpm') AS rpm_score,
           max(score) FILTER (sensor = 'temperature_exhaust') AS temperature_exhaust_score,
           max(score) FILTER (sensor = 'temperature_cooling') AS temperature_cooling_score,
           max(score) FILTER (sensor = 'pressure_lube') AS pressure_lube_score,
           max(score) FILTER (sensor = 'pressure_fuel') AS pressure_fuel_score,
           max(score) FILTER (sensor = 'vibration_rms') AS vibration_rms_score
    FROM sensor_scores WHERE kind = 'reading' GROUP BY item
) AS by_sensor ON item = row_no
