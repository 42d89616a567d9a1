SELECT engine_id, min(window_end) AS opened_at, last(next_end ORDER BY window_end) AS cleared_at,
       date_diff('minute', opened_at, cleared_at) AS duration_minutes, count(*) AS low_windows, min(mean) AS worst_avg
FROM (
    SELECT *, lead(window_end) OVER history AS next_end, sum((NOT is_low)::INT) OVER history AS incident
    FROM point_windows WINDOW history AS (PARTITION BY engine_id ORDER BY window_end)
)
WHERE is_low GROUP BY engine_id, incident
