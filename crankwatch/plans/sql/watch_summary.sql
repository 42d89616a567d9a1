WITH watches AS (
    SELECT engine_id, time_bucket(INTERVAL 4 HOURS, ts) AS watch_start, count(*) AS readings,
           count(*) FILTER (health_score <= 75) AS alert_readings, min(health_score) AS min_health_score,
           first(ts ORDER BY health_score, ts) AS worst_ts, sum(hundredths) / (100 * count(*)) AS avg_health_score,
           round(avg(health_score), 9) AS mean
    FROM scored WHERE ts IS NOT NULL GROUP BY 1, 2
)
SELECT w.* EXCLUDE (mean),
       CASE WHEN w.mean >= 90 THEN 'OPTIMAL' WHEN w.mean >= 75 THEN 'GOOD' WHEN w.mean >= 60 THEN 'CAUTION'
            WHEN w.mean >= 40 THEN 'ALERT' ELSE 'CRITICAL' END AS kpi_status,
       earlier.avg_health_score AS previous_avg
FROM watches AS w LEFT JOIN watches AS earlier
  ON earlier.engine_id = w.engine_id AND earlier.watch_start = w.watch_start - INTERVAL 4 HOURS
