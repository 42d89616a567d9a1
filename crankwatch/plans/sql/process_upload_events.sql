WITH errors AS (
    SELECT upload_id, arg_min(if(has_surplus, 'surplus_cells', 'bad_number') || ' in data line ' || line_no, line_no)
               AS error
    FROM checked_lines WHERE has_surplus OR has_junk GROUP BY upload_id
)
SELECT event_id, record_no, object_key AS input_key, coalesce(files.outcome, 'failed') AS outcome,
       CASE WHEN bucket_name IS NULL OR object_key IS NULL THEN 'the record names no object'
            WHEN upload_id IS NULL THEN 'no such object'
            WHEN files.outcome = 'failed' THEN coalesce(error, 'blank file') END AS error,
       if(files.outcome = 'success', replace(object_key, 'engine-data', 'processed'), NULL) AS output_key,
       total_rows, avg_health_score, min_health_score
FROM notices LEFT JOIN (FROM upload_figures WHERE is_newest) AS files USING (bucket_name, object_key)
LEFT JOIN errors USING (upload_id)
