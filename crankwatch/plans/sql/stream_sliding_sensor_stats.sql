SELECT engine_id, sensor, time_bucket(INTERVAL 15 MINUTES, ts) - to_minutes(15 * range) AS window_start,
       count(*) AS value_count, round_even(round(avg(value) * 1e6, 4), 0) / 1e6 AS mean_value,
       round_even(round(stddev_samp(value) * 1e6, 4), 0) / 1e6 AS std_value
FROM cells, range(4) WHERE ts IS NOT NULL AND first_copy AND value IS NOT NULL GROUP BY 1, 2, 3
