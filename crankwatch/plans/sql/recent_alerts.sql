SELECT engine_id, row_number() OVER (PARTITION BY engine_id ORDER BY ts, reading_id)::INT AS alert_no,
       reading_id, ts, health_score, health_status, temperature_exhaust, pressure_lube, vibration_rms
FROM (
    FROM scored WHERE ts IS NOT NULL AND health_status IN ('CAUTION', 'ALERT', 'CRITICAL')
    QUALIFY row_number() OVER (PARTITION BY engine_id ORDER BY ts DESC, reading_id DESC) <= 15
)
