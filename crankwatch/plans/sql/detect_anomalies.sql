SELECT * EXCLUDE (row_no)
FROM (SELECT row_no, reading_id, engine_id, ts, sensor, round(z, 3) AS z, coalesce(abs(z) >= 2, false) AS flag
      FROM zscores WHERE basis = 'engine')
PIVOT (any_value(z) AS zscore, any_value(flag) AS anomaly FOR sensor IN (
    'rpm', 'temperature_exhaust', 'temperature_cooling', 'pressure_lube', 'pressure_fuel', 'vibration_rms'))
