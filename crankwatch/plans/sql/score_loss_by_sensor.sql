SELECT *, points_lost / nullif(sum(points_lost) OVER (PARTITION BY engine_id), 0) AS loss_share
FROM (
    SELECT engine_id, sensor, count(*) FILTER (score < 100) AS reduced_readings,
           count(*) FILTER (score < 20) AS penalised_readings, count(*) - count(value) AS null_readings,
           sum(weight * (100 - score) + if(score < 20, 40 * weight, 0)) AS points_lost
    FROM sensor_scores JOIN readings ON item = row_no WHERE kind = 'reading' GROUP BY engine_id, sensor
)
