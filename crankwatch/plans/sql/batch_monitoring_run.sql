SELECT engine_id, run_id, count(*) AS total_readings, count(*) FILTER (fault_injected) AS faults_injected,
       sum(critical)::BIGINT AS critical_anomalies, sum(warning)::BIGINT AS warning_anomalies,
       round_even(sum(hundredths) / count(*), 0) / 100 AS avg_health_score, min(health_score) AS min_health_score,
       count(*) FILTER (health_status = 'OPTIMAL') AS optimal_count,
       count(*) FILTER (health_status = 'GOOD') AS good_count,
       count(*) FILTER (health_status = 'CAUTION') AS caution_count,
       count(*) FILTER (health_status = 'ALERT') AS alert_count,
       count(*) FILTER (health_status = 'CRITICAL') AS critical_count
FROM scored JOIN (
    SELECT row_no, count(*) FILTER (abs(z) >= 3) AS critical, count(*) FILTER (abs(z) >= 2 AND abs(z) < 3) AS warning
    FROM (SELECT row_no, round(z, 9) AS z FROM zscores WHERE basis = 'run') GROUP BY row_no
) USING (row_no)
GROUP BY engine_id, run_id
