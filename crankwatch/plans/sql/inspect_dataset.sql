SELECT engine_id, sensor, count(*) - count(value) AS null_count, count(value) AS value_count,
       avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max_value,
       min(value) FILTER (NOT fault_injected) AS normal_min, max(value) FILTER (NOT fault_injected) AS normal_max,
       count(*) FILTER (NOT fault_injected AND value NOT BETWEEN normal_low AND normal_high) AS violations,
       if(violations = 0, 'OK', 'NOT OK') AS verdict
FROM cells GROUP BY engine_id, sensor
