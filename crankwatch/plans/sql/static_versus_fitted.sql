SELECT engine_id, sensor, count(value) FILTER (by_fitted AND by_static) AS both_critical,
       count(value) FILTER (by_fitted AND NOT by_static) AS fitted_only,
       count(value) FILTER (by_static AND NOT by_fitted) AS static_only,
       count(value) FILTER (NOT by_fitted AND NOT by_static) AS neither_critical
FROM (SELECT *, (abs(z) >= 3) IS TRUE AS by_fitted, abs(static_z) >= 3 AS by_static FROM zscores WHERE basis = 'engine')
GROUP BY engine_id, sensor
