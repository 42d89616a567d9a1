WITH pairs AS (
    SELECT cells.*, rpm FROM cells JOIN (SELECT row_no, rpm FROM readings) USING (row_no)
    WHERE sensor <> 'rpm' AND first_copy AND value IS NOT NULL AND rpm IS NOT NULL
), lines AS (
    SELECT engine_id, sensor, regr_intercept(value, rpm) AS intercept, regr_slope(value, rpm) AS slope, count(*) AS m
    FROM pairs WHERE NOT fault_injected GROUP BY engine_id, sensor HAVING m >= 30 AND min(rpm) < max(rpm)
), fitted AS (
    SELECT *, intercept + slope * rpm AS expected_value,
           sqrt(sum(pow(value - expected_value, 2)) FILTER (NOT fault_injected)
                OVER (PARTITION BY engine_id, sensor) / (m - 2)) AS spread
    FROM pairs JOIN lines USING (engine_id, sensor)
)
SELECT reading_id, sensor, engine_id, ts, value AS sensor_value, expected_value,
       (value - expected_value) / spread AS residual_z
FROM fitted WHERE spread >= 1e-6 AND abs(residual_z) >= 3
