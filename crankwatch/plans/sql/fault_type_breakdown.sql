SELECT engine_id, CASE len(signs) WHEN 0 THEN 'unclear' WHEN 1 THEN signs[1] ELSE 'combined' END AS fault_type,
       count(*) AS readings, count(*) / sum(count(*)) OVER (PARTITION BY engine_id) AS fault_share,
       sum(hundredths) / (100 * count(*)) AS avg_health_score
FROM (
    SELECT *, list_distinct([if(temperature_exhaust >= 410, 'overheating', NULL),
                             if(pressure_lube <= 2.5, 'low_lube_pressure', NULL),
                             if(vibration_rms >= 7, 'high_vibration', NULL)]) AS signs
    FROM scored WHERE fault_injected
)
GROUP BY 1, 2
