WITH faulty AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, ts) AS window_start,
           sum((fault_injected IS NOT TRUE)::INT) OVER (PARTITION BY engine_id, run_id ORDER BY ts, reading_id)
               AS episode
    FROM readings WHERE ts IS NOT NULL AND first_copy
    QUALIFY fault_injected
)
SELECT engine_id, run_id, first(reading_id ORDER BY ts, reading_id) AS first_reading_id, min(ts) AS start_ts,
       max(ts) AS end_ts, count(*) AS readings, min(window_end) FILTER (is_low) AS alarm_at,
       (epoch_us(alarm_at) - epoch_us(start_ts)) / 1e6 AS delay_seconds
FROM faulty JOIN score_windows USING (engine_id, window_start)
GROUP BY engine_id, run_id, episode
