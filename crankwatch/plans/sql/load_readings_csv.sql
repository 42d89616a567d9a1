SELECT upload_id, engine_id, ts, by_sensor.* EXCLUDE (upload_id, line_no),
       CASE WHEN label_text IN ('True', '1') THEN true WHEN label_text IN ('False', '0') THEN false END
           AS fault_injected
FROM checked_lines JOIN upload_files USING (upload_id)
JOIN (
    FROM (SELECT upload_id, line_no, sensor, value FROM upload_cells)
    PIVOT (any_value(value) FOR sensor IN (
        'rpm', 'temperature_exhaust', 'temperature_cooling', 'pressure_lube', 'pressure_fuel', 'vibration_rms'))
) AS by_sensor USING (upload_id, line_no)
WHERE ends_with(object_key, '.csv') AND NOT has_surplus AND NOT has_junk AND ts IS NOT NULL
