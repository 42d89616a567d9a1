WITH verdicts AS (
    SELECT upload_id, line_no, ts, CASE WHEN has_surplus THEN 'surplus' WHEN has_junk THEN 'number'
                                        WHEN ts IS NULL THEN 'time' ELSE 'good' END AS verdict
    FROM checked_lines
), ordered AS (
    SELECT *, ts < lag(ts) OVER (PARTITION BY upload_id, verdict ORDER BY line_no) AS steps_back FROM verdicts
)
SELECT upload_id,
       (SELECT coalesce(string_agg(sensor, ',' ORDER BY sensor), '') FROM sensor_specs
        WHERE list_contains(header, sensor) IS NOT TRUE) AS missing_sensors,
       count(line_no) AS data_lines, count(*) FILTER (verdict = 'surplus') AS surplus_lines,
       count(*) FILTER (verdict = 'number') AS bad_number_lines, count(*) FILTER (verdict = 'time') AS bad_time_lines,
       count(*) FILTER (verdict = 'good') AS good_lines,
       count(*) FILTER (verdict = 'good' AND steps_back) = 0 AS in_time_order
FROM upload_texts LEFT JOIN ordered USING (upload_id)
WHERE ends_with(object_key, '.csv') GROUP BY upload_id, header
