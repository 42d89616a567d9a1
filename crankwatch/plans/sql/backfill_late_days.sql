SELECT ts::DATE AS reading_date, count(*) FILTER (received_at < '2026-03-02 12:00:00') AS first_load_rows,
       count(*) AS final_rows, sum(hundredths) / (100 * count(*)) AS avg_health_score,
       CASE WHEN max(received_at) < '2026-03-02 12:00:00' THEN 'kept'
            WHEN min(received_at) >= '2026-03-02 12:00:00' THEN 'added' ELSE 'rewritten' END AS day_change
FROM scored WHERE ts IS NOT NULL AND first_copy GROUP BY reading_date
