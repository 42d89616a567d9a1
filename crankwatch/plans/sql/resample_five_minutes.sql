WITH slotted AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, ts) AS window_start FROM readings WHERE ts IS NOT NULL AND first_copy
), grid AS (
    SELECT engine_id, run_id,
           unnest(generate_series(min(window_start), max(window_start), INTERVAL 5 MINUTES)) AS window_start
    FROM slotted GROUP BY engine_id, run_id
)
SELECT engine_id, run_id, window_start, count(reading_id) AS readings, avg(rpm) AS rpm_mean,
       avg(temperature_exhaust) AS temperature_exhaust_mean, avg(temperature_cooling) AS temperature_cooling_mean,
       avg(pressure_lube) AS pressure_lube_mean, avg(pressure_fuel) AS pressure_fuel_mean,
       avg(vibration_rms) AS vibration_rms_mean
FROM grid LEFT JOIN slotted USING (engine_id, run_id, window_start) GROUP BY ALL
