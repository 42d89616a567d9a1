SELECT engine_id, reading_id, ts, health_score, health_status,
       max(ts) FILTER (health_score <= 75) OVER (PARTITION BY engine_id) AS last_alert_ts,
       ts < max(ts) OVER () - INTERVAL 8 HOURS AS is_silent
FROM scored WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY engine_id ORDER BY ts DESC, reading_id DESC) = 1
