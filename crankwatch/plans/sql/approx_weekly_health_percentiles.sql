SELECT reading_date, count(*) AS readings, quantile_disc(health_score, 0.02) AS p02,
       quantile_disc(health_score, 0.1) AS p10, quantile_disc(health_score, 0.5) AS p50
FROM (SELECT DISTINCT ts::DATE AS reading_date FROM readings)
JOIN scored ON ts::DATE BETWEEN reading_date - 6 AND reading_date
GROUP BY reading_date
