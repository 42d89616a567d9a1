WITH alerts AS (
    SELECT *, (ts <= lag(ts) OVER (PARTITION BY engine_id ORDER BY ts) + INTERVAL 10 MINUTES) IS NOT TRUE AS opens
    FROM scored WHERE ts IS NOT NULL AND first_copy AND health_score <= 75
)
SELECT engine_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS alerts, min(health_score) AS min_health_score
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY engine_id ORDER BY ts) AS burst FROM alerts)
GROUP BY engine_id, burst
