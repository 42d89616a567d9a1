SELECT engine_id, sensor AS column_name, count(*) - count(value) AS null_count FROM cells GROUP BY ALL
UNION ALL SELECT engine_id, 'ts', count(*) - count(ts) FROM readings GROUP BY engine_id
UNION ALL SELECT engine_id, 'fault_injected', count(*) - count(fault_injected) FROM readings GROUP BY engine_id
