SELECT engine_id, sensor, count(*) FILTER (in_opening) AS slice_rows,
       count(*) FILTER (in_opening AND NOT fault_injected) AS normal_rows, count(trained) AS value_count,
       any_value(mean) AS baseline_mean, any_value(std) AS baseline_std
FROM zscores WHERE basis = 'engine' GROUP BY engine_id, sensor
