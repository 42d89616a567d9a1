SELECT strftime(received_at, 'engine-data/year=%Y/month=%m/day=%d') AS folder, count(DISTINCT row_no) AS readings,
       count(DISTINCT engine_id) AS engines, count(DISTINCT row_no) FILTER (fault_injected) AS faults,
       count(value) AS sensor_values, min(ts) AS first_ts, max(ts) AS last_ts
FROM cells GROUP BY folder
