SELECT * EXCLUDE (mean),
       CASE WHEN mean >= 90 THEN 'OPTIMAL' WHEN mean >= 75 THEN 'GOOD' WHEN mean >= 60 THEN 'CAUTION'
            WHEN mean >= 40 THEN 'ALERT' ELSE 'CRITICAL' END AS kpi_status
FROM (
    SELECT engine_id, coalesce(day, month, 'all') AS period_label, count(*) AS readings,
           count(*) FILTER (fault_injected) AS faults, min(health_score) AS min_health_score,
           sum(hundredths) / (100 * count(*)) AS avg_health_score, round(avg(health_score), 9) AS mean
    FROM (SELECT *, strftime(ts, '%Y-%m-%d') AS day, strftime(ts, '%Y-%m') AS month FROM scored WHERE ts IS NOT NULL)
    GROUP BY ROLLUP (engine_id), ROLLUP (month, day) HAVING count(*) > 0
)
