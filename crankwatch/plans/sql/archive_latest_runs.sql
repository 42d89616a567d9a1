SELECT engine_id, run_id, max(received_at) AS uploaded_at,
       strftime(max(received_at), 'engine-data/year=%Y/month=%m/day=%d') AS folder, count(*) AS readings,
       round_even(sum(hundredths) / count(*), 0) / 100 AS avg_health_score
FROM scored GROUP BY engine_id, run_id
QUALIFY row_number() OVER (PARTITION BY engine_id ORDER BY uploaded_at DESC, run_id DESC) = 1
