SELECT sensor, count(value) AS value_count, avg(value) AS new_mean, stddev_samp(value) AS new_std,
       count(*) FILTER (abs(static_z) >= 3) AS old_false_alarms,
       count(*) FILTER (abs(round(new_z, 3)) >= 3) AS new_false_alarms
FROM sensor_specs LEFT JOIN (
    SELECT sensor, value, static_z, (value - avg(value) OVER fleet) / nullif(stddev_samp(value) OVER fleet, 0) AS new_z
    FROM cells WHERE NOT fault_injected WINDOW fleet AS (PARTITION BY sensor)
) USING (sensor)
GROUP BY sensor
