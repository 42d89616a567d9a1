SELECT engine_id, sensor, count(*) AS value_count, round(regr_slope(value, days), 6) AS slope_per_day,
       regr_intercept(value, days) AS current_level,
       CASE WHEN current_level NOT BETWEEN normal_low AND normal_high THEN 0
            WHEN slope_per_day > 0 THEN (normal_high - current_level) / slope_per_day
            WHEN slope_per_day < 0 THEN (normal_low - current_level) / slope_per_day END AS days_to_limit
FROM (
    SELECT *, (epoch_us(ts) - max(epoch_us(ts)) OVER (PARTITION BY engine_id, sensor)) / 86400e6 AS days
    FROM cells WHERE NOT fault_injected AND ts IS NOT NULL AND first_copy AND value IS NOT NULL
)
GROUP BY engine_id, sensor, normal_low, normal_high HAVING min(days) <= -1
