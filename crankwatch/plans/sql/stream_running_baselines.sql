SELECT engine_id, sensor, count(*) AS value_count, avg(value) AS baseline_mean, stddev_samp(value) AS baseline_std
FROM cells WHERE NOT fault_injected AND first_copy AND value IS NOT NULL GROUP BY ALL
