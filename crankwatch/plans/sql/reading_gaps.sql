SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       ceil(gap_seconds / 60)::BIGINT - 1 AS missed_readings
FROM (
    SELECT engine_id, run_id, ts AS gap_start, lead(ts) OVER (PARTITION BY engine_id, run_id ORDER BY ts) AS gap_end
    FROM readings WHERE ts IS NOT NULL
)
WHERE gap_end > gap_start + INTERVAL 60 SECONDS
