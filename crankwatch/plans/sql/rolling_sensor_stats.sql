WITH thousandths AS (
    SELECT row_no, reading_id, engine_id, ts, sensor, 1000 * avg(value) OVER hour AS m,
           1000 * stddev_samp(value) OVER hour AS s
    FROM cells WHERE ts IS NOT NULL
    WINDOW hour AS (PARTITION BY engine_id, sensor ORDER BY epoch_us(ts)
                    RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
)
SELECT * EXCLUDE (row_no)
FROM (
    SELECT * REPLACE (if(abs(m - floor(m) - 0.5) <= 1e-6, 2 * round(m / 2), round(m)) / 1000 AS m,
                      if(abs(s - floor(s) - 0.5) <= 1e-6, 2 * round(s / 2), round(s)) / 1000 AS s)
    FROM thousandths
)
PIVOT (any_value(m) AS mean, any_value(s) AS std FOR sensor IN (
    'rpm', 'temperature_exhaust', 'temperature_cooling', 'pressure_lube', 'pressure_fuel', 'vibration_rms'))
