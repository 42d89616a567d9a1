-- For a feed whose micro-batches follow received_at.
SELECT * FROM (
    SELECT engine_id, window_start, due_at, if(round(avg(health_score), 9) < 60, 'ALARM', 'OK') AS new_state,
           count(*) AS readings, sum(hundredths) / (100 * count(*)) AS avg_health_score
    FROM (SELECT *, time_bucket(INTERVAL 5 MINUTES, ts) AS window_start, window_start + INTERVAL 6 MINUTES AS due_at
          FROM scored WHERE first_copy)
    WHERE received_at BETWEEN ts - INTERVAL 5 MINUTES AND due_at
      AND due_at < (SELECT max(received_at) FROM readings WHERE ts IS NOT NULL)
    GROUP BY engine_id, window_start, due_at
)
QUALIFY new_state <> lag(new_state, 1, 'OK') OVER (PARTITION BY engine_id ORDER BY window_start)
