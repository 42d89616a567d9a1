WITH entered AS (
    SELECT * FROM overhauls QUALIFY overhaul_id = min(overhaul_id) OVER (PARTITION BY engine_id, overhauled_at)
), done AS (
    SELECT *, lag(overhauled_at) OVER in_time AS previous_at, lead(overhauled_at) OVER in_time AS next_at
    FROM entered WINDOW in_time AS (PARTITION BY engine_id ORDER BY overhauled_at)
), logged AS (
    SELECT * FROM (SELECT DISTINCT * FROM engine_logbook) UNPIVOT (value FOR sensor IN (
        rpm, temperature_exhaust, temperature_cooling, pressure_lube, pressure_fuel, vibration_rms))
), sides AS (
    SELECT overhaul_id, sensor,
           count(*) FILTER (logged_at < overhauled_at) AS before_values,
           avg(value) FILTER (logged_at < overhauled_at) AS before_mean,
           count(*) FILTER (logged_at >= overhauled_at) AS after_values,
           avg(value) FILTER (logged_at >= overhauled_at) AS after_mean
    FROM done JOIN logged USING (engine_id)
    WHERE isfinite(value) AND abs(logged.hour_meter - done.hour_meter) <= 500
      AND (previous_at IS NULL OR logged_at >= previous_at) AND (next_at IS NULL OR logged_at < next_at)
    GROUP BY overhaul_id, sensor
)
SELECT overhaul_id, sensor, engine_id, make_timestamp(epoch_us(overhauled_at)) AS overhauled_at, reason,
       coalesce(before_values, 0) AS before_values, before_mean, coalesce(after_values, 0) AS after_values, after_mean,
       round((abs(before_mean - static_mean) - abs(after_mean - static_mean)) / static_std, 9) AS recovery,
       round(after_mean, 9) NOT BETWEEN optimal_low AND optimal_high AS still_out_of_range
FROM (FROM done, sensor_specs) LEFT JOIN sides USING (overhaul_id, sensor)
