WITH marked AS (
    SELECT *, (abs(lag(z) OVER history) >= 2 AND ts <= lag(ts) OVER history + INTERVAL 5 MINUTES) IS NOT TRUE AS opens
    FROM zscores WHERE basis = 'distinct'
    WINDOW history AS (PARTITION BY engine_id, sensor ORDER BY ts, reading_id)
)
SELECT engine_id, sensor, any_value(reading_id) FILTER (opens) AS first_reading_id, min(ts) AS start_ts,
       max(ts) AS end_ts, count(*) AS readings, count(*) FILTER (abs(z) >= 3) AS critical_readings,
       round(max(abs(z)), 3) AS peak_zscore,
       if(max(ts) >= min(ts) + INTERVAL 5 MINUTES, 'sustained', 'transient') AS kind
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY engine_id, sensor ORDER BY ts, reading_id) AS episode
      FROM marked WHERE abs(z) >= 2)
GROUP BY engine_id, sensor, episode
