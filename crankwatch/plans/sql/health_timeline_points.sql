SELECT reading_id, engine_id, ts, health_score
FROM scored WHERE ts IS NOT NULL AND first_copy
WINDOW hour AS (PARTITION BY engine_id, date_trunc('hour', ts))
QUALIFY 1 IN (row_number() OVER (hour ORDER BY ts, reading_id),
              row_number() OVER (hour ORDER BY ts DESC, reading_id DESC),
              row_number() OVER (hour ORDER BY health_score, ts, reading_id),
              row_number() OVER (hour ORDER BY health_score DESC, ts, reading_id))
