SELECT engine_id, row_number() OVER (PARTITION BY engine_id ORDER BY report_order, ts, reading_id)::INT AS event_no,
       sensor, reading_id, ts, round(value, 2) AS sensor_value, round(z, 3) AS zscore,
       greatest(count(*) OVER (PARTITION BY engine_id) - 5, 0) AS remaining
FROM zscores WHERE basis = 'engine' AND abs(z) >= 3
QUALIFY event_no <= 5
