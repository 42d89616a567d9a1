SELECT * EXCLUDE (row_no, run_id, received_at, first_copy)
FROM readings WHERE ts BETWEEN '2026-02-23 10:00:00' AND '2026-03-02 10:00:00'
