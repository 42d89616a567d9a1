-- For a feed whose micro-batches follow received_at.
SELECT engine_id, window_start, window_start + INTERVAL 5 MINUTES AS window_end, count(*) AS readings,
       sum(hundredths) / (100 * count(*)) AS avg_health_score, min(health_score) AS min_health_score
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTES, ts) AS window_start FROM scored WHERE first_copy)
WHERE received_at BETWEEN ts - INTERVAL 5 MINUTES AND window_start + INTERVAL 15 MINUTES
  AND window_start + INTERVAL 15 MINUTES < (SELECT max(received_at) FROM readings WHERE ts IS NOT NULL)
GROUP BY engine_id, window_start
HAVING round(avg(health_score), 9) < 60
