SELECT * EXCLUDE (row_no)
FROM (SELECT row_no, reading_id, engine_id, ts, sensor, static_z FROM cells)
PIVOT (any_value(static_z) AS zscore FOR sensor IN (
    'rpm', 'temperature_exhaust', 'temperature_cooling', 'pressure_lube', 'pressure_fuel', 'vibration_rms'))
