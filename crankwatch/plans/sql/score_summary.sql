SELECT engine_id, count(*) AS readings, round_even(sum(hundredths) / count(*), 0) / 100 AS avg_health_score,
       min(health_score) AS min_health_score,
       count(*) FILTER (health_status = 'OPTIMAL') AS optimal_count,
       count(*) FILTER (health_status = 'GOOD') AS good_count,
       count(*) FILTER (health_status = 'CAUTION') AS caution_count,
       count(*) FILTER (health_status = 'ALERT') AS alert_count,
       count(*) FILTER (health_status = 'CRITICAL') AS critical_count
FROM scored GROUP BY engine_id
