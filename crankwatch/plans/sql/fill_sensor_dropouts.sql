WITH neighbours AS (
    SELECT *, last_value(point IGNORE NULLS) OVER (series ORDER BY ts, reading_id) AS a,
           last_value(point IGNORE NULLS) OVER (series ORDER BY ts DESC, reading_id DESC) AS b
    FROM (SELECT *, if(value IS NULL, NULL, {'t': epoch_us(ts), 'v': value}) AS point
          FROM cells WHERE first_copy AND ts IS NOT NULL)
    WINDOW series AS (PARTITION BY engine_id, run_id, sensor)
), repaired AS (
    SELECT *, if(b.t - a.t <= 1800000000, a.v + (b.v - a.v) * if(a.t = b.t, 0, (epoch_us(ts) - a.t) / (b.t - a.t)), NULL)
               AS filled,
           100 - greatest(optimal_low - filled, filled - optimal_high, 0) / ((optimal_high - optimal_low) / 2) * 50
               AS unrounded,
           if(filled IS NULL, 0, greatest(0, (unrounded * 100 + 6755399441055744 - 6755399441055744) / 100)) AS score
    FROM neighbours
), rescored AS (
    SELECT row_no, map(list(sensor), list(filled)) AS by_sensor, (count(filled) - count(value))::INT AS filled_sensors,
           (greatest(0, list_reduce(list(score * weight ORDER BY score_order), lambda x, y: x + y)
               - list_reduce(list(if(score < 20, 40 * weight, 0) ORDER BY score_order), lambda x, y: x + y))
               * 100 + 6755399441055744 - 6755399441055744) / 100 AS new_score
    FROM repaired GROUP BY row_no
)
SELECT reading_id, engine_id, ts, by_sensor['rpm'] AS rpm, by_sensor['temperature_exhaust'] AS temperature_exhaust,
       by_sensor['temperature_cooling'] AS temperature_cooling, by_sensor['pressure_lube'] AS pressure_lube,
       by_sensor['pressure_fuel'] AS pressure_fuel, by_sensor['vibration_rms'] AS vibration_rms,
       filled_sensors, health_score AS original_score, new_score AS health_score
FROM scored JOIN rescored USING (row_no)
