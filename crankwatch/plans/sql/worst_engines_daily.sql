SELECT ts::DATE AS reading_date,
       row_number() OVER (day ORDER BY round(avg(health_score), 9), engine_id)::INT AS place,
       engine_id, count(*) AS readings, sum(hundredths) / (100 * count(*)) AS avg_health_score,
       sum(sum(hundredths)) OVER day / (100 * sum(count(*)) OVER day) AS fleet_avg
FROM scored WHERE ts IS NOT NULL GROUP BY reading_date, engine_id
WINDOW day AS (PARTITION BY reading_date)
QUALIFY place <= 5
