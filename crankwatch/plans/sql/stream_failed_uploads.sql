WITH places AS (
    SELECT upload_id, place, row_number() OVER (PARTITION BY upload_id ORDER BY place) - 1 AS line_no
    FROM (SELECT upload_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
          FROM (SELECT upload_id, regexp_split_to_array(file_text, '\r?\n') AS lines FROM upload_files))
    WHERE line <> ''
), first_bad AS (
    SELECT upload_id, line_no, header, has_surplus FROM checked_lines WHERE has_surplus OR has_junk
    QUALIFY line_no = min(line_no) OVER (PARTITION BY upload_id)
), findings AS (
    SELECT upload_id, if(has_surplus, 'surplus_cells', 'bad_number') AS damage, place AS bad_line_no,
           arg_min(sensor, list_position(header, sensor)) FILTER (is_junk AND NOT has_surplus) AS bad_sensor
    FROM first_bad JOIN places USING (upload_id, line_no) JOIN upload_cells USING (upload_id, line_no)
    GROUP BY upload_id, has_surplus, place
)
SELECT upload_id, engine_id, bucket_name, object_key, uploaded_at, strlen(file_text) AS size_bytes,
       coalesce(damage, 'blank') AS reason, bad_line_no, bad_sensor,
       first_value(if(failed, NULL, upload_id) IGNORE NULLS) OVER later AS repaired_by,
       first_value(if(failed, NULL, uploaded_at) IGNORE NULLS) OVER later AS repaired_at
FROM uploads LEFT JOIN findings USING (upload_id)
WHERE starts_with(object_key, 'engine-data/')
WINDOW later AS (PARTITION BY bucket_name, object_key ORDER BY uploaded_at, upload_id
                 ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
QUALIFY failed
