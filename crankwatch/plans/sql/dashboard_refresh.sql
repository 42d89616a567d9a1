SELECT * EXCLUDE (mean),
       CASE WHEN mean >= 90 THEN 'OPTIMAL' WHEN mean >= 75 THEN 'GOOD' WHEN mean >= 60 THEN 'CAUTION'
            WHEN mean >= 40 THEN 'ALERT' ELSE 'CRITICAL' END AS kpi_status
FROM (
    SELECT engine_id, count(*) AS total_readings, count(*) FILTER (fault_injected) AS fault_events,
           sum(critical)::BIGINT AS critical_anomalies, min(health_score) AS min_health_score,
           sum(hundredths) / (100 * count(*)) AS avg_health_score, round(avg(health_score), 9) AS mean
    FROM scored
    JOIN (SELECT row_no, count(*) FILTER (abs(z) >= 3) AS critical FROM zscores WHERE basis = 'engine' GROUP BY row_no)
    USING (row_no)
    GROUP BY engine_id
)
