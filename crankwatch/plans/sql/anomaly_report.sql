SELECT engine_id, coalesce(sensor, 'ALL') AS sensor, count(*) FILTER (abs(z) >= 2) AS anomalies,
       count(*) FILTER (abs(z) >= 3) AS critical_count, count(*) FILTER (abs(z) >= 2 AND abs(z) < 3) AS warning_count,
       round(max(abs(z)) FILTER (abs(z) >= 2), 3) AS max_zscore
FROM zscores WHERE basis = 'engine'
GROUP BY engine_id, ROLLUP (sensor) HAVING anomalies > 0 OR grouping(sensor) = 1
