SELECT engine_id, ts::DATE AS report_date, strftime(min(ts), '%Y-%m-%d %H:%M:%S') AS period_start,
       strftime(max(ts), '%Y-%m-%d %H:%M:%S') AS period_end, count(*) AS total_readings,
       count(*) FILTER (fault_injected) AS fault_events, min(health_score) AS min_health_score,
       sum(hundredths) / (100 * count(*)) AS avg_health_score,
       CASE WHEN round(avg(health_score), 9) >= 90 THEN 'OPTIMAL' WHEN round(avg(health_score), 9) >= 75 THEN 'GOOD'
            WHEN round(avg(health_score), 9) >= 60 THEN 'CAUTION' ELSE 'CRITICAL' END AS score_tier
FROM scored WHERE ts IS NOT NULL GROUP BY 1, 2
