SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT engine_id) AS engines,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS probability
FROM (
    SELECT engine_id, health_status AS from_status,
           lead(health_status) OVER (PARTITION BY engine_id, run_id ORDER BY ts, reading_id) AS to_status
    FROM scored WHERE ts IS NOT NULL AND first_copy
)
WHERE to_status IS NOT NULL GROUP BY 1, 2
