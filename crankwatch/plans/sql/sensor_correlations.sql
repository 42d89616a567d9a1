SELECT engine_id, sensor_a, sensor_b, count(x) AS pair_count,
       if(count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y), round(corr(x, y), 6), NULL) AS correlation
FROM (
    SELECT a.engine_id, a.sensor AS sensor_a, b.sensor AS sensor_b,
           if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM cells AS a JOIN cells AS b ON a.row_no = b.row_no AND a.sensor < b.sensor
    WHERE NOT a.fault_injected AND a.first_copy
)
GROUP BY 1, 2, 3
