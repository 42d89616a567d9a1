SELECT reading_id, sensor, engine_id, ts, round(value, 2) AS sensor_value, round((value - mean) / std, 3) AS zscore,
       if(abs(value - mean) / std >= 3, 'critical', 'warning') AS severity
FROM cells JOIN (
    SELECT engine_id, sensor, avg(value) AS mean, stddev_samp(value) AS std
    FROM cells WHERE ts IS NOT NULL AND first_copy AND received_at < '2026-03-01' AND NOT fault_injected
    GROUP BY engine_id, sensor HAVING min(value) < max(value)
) USING (engine_id, sensor)
WHERE ts IS NOT NULL AND first_copy AND received_at >= '2026-03-01' AND abs(value - mean) / std >= 2
