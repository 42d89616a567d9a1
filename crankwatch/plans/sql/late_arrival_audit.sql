SELECT engine_id, count(*) AS readings, count(*) FILTER (delay > 600) AS late_readings,
       count(*) FILTER (delay < 0) AS early_readings, max(delay) AS max_delay_seconds,
       count(*) FILTER (behind > 0) AS out_of_order_readings,
       coalesce(max(behind) FILTER (behind > 0), 0) AS max_behind_seconds
FROM (
    SELECT engine_id, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay,
           (max(epoch_us(ts)) OVER arrived - epoch_us(ts)) / 1e6 AS behind
    FROM readings WHERE ts IS NOT NULL AND first_copy
    WINDOW arrived AS (PARTITION BY engine_id ORDER BY epoch_us(received_at)
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
GROUP BY engine_id
