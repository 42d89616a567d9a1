SELECT engine_id, count(*) AS total_readings, min(ts) AS start_time, max(ts) AS end_time,
       round_even((epoch_us(max(ts)) - epoch_us(min(ts))) / 360000000, 0) / 10 AS duration_hours,
       count(*) FILTER (fault_injected) AS fault_count,
       round_even(10000 * fault_count / nullif(count(fault_injected), 0), 0) / 10000 AS fault_rate
FROM readings GROUP BY engine_id
