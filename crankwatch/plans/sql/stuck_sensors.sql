WITH marked AS (
    SELECT *, (value = lag(value) OVER (PARTITION BY engine_id, run_id, sensor ORDER BY ts, reading_id))
              IS NOT TRUE AS opens
    FROM cells WHERE ts IS NOT NULL AND first_copy
)
SELECT engine_id, run_id, sensor, any_value(reading_id) FILTER (opens) AS first_reading_id, min(ts) AS start_ts,
       max(ts) AS end_ts, count(*) AS readings, any_value(value) AS stuck_value
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY engine_id, run_id, sensor ORDER BY ts, reading_id) AS stretch
      FROM marked)
GROUP BY engine_id, run_id, sensor, stretch HAVING count(*) >= 10
