SELECT '2026' AS lake_year, '03' AS lake_month, count(*) AS readings,
       sum(hundredths) / (100 * count(*)) AS avg_health_score
FROM scored WHERE strftime(received_at, '%Y-%m') = '2026-03'
