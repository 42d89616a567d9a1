SELECT engine_id, sensor, count(*) FILTER (NOT is_expired) AS raw_values, count(*) FILTER (is_expired) AS expired_values,
       count(DISTINCT date_trunc('hour', ts)) FILTER (is_expired) AS summary_hours, avg(value) AS mean_value,
       stddev_samp(value) * (min(value) < max(value))::INT AS std_value,
       min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, ts < TIMESTAMP '2026-03-08' AS is_expired FROM cells)
WHERE first_copy AND ts IS NOT NULL AND value IS NOT NULL
GROUP BY engine_id, sensor
