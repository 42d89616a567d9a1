SELECT engine_id, ts, * EXCLUDE (engine_id, ts, row_no, run_id, first_copy),
       count(*) OVER (PARTITION BY engine_id, ts) AS versions
FROM readings WHERE ts IS NOT NULL AND first_copy
QUALIFY row_number() OVER (PARTITION BY engine_id, ts ORDER BY received_at DESC, reading_id DESC) = 1
