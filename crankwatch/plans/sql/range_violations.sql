SELECT reading_id, engine_id, ts, sensor, value AS sensor_value, if(value > normal_high, 'high', 'low') AS side,
       if(value > normal_high, normal_high, normal_low) AS limit_value
FROM cells WHERE NOT fault_injected AND value NOT BETWEEN normal_low AND normal_high
