SELECT reading_id, sensor, engine_id, ts, value AS sensor_value, round(z, 3) AS zscore,
       if(abs(z) >= 3, 'critical', 'warning') AS severity, baseline_count
FROM (
    SELECT *, count(normal) OVER hour AS baseline_count, min(normal) OVER hour < max(normal) OVER hour AS varies,
           (value - avg(normal) OVER hour) / stddev_samp(normal) OVER hour AS z
    FROM (SELECT *, if(NOT fault_injected, value, NULL) AS normal FROM cells WHERE ts IS NOT NULL AND first_copy)
    WINDOW hour AS (PARTITION BY engine_id, sensor ORDER BY epoch_us(ts)
                    RANGE BETWEEN 3599999999 PRECEDING AND 1 PRECEDING)
)
WHERE baseline_count >= 30 AND varies AND abs(z) >= 2
