SELECT reading_id, engine_id, run_id, ts, ts::DATE AS reading_date, rpm, temperature_exhaust, temperature_cooling,
       pressure_lube, pressure_fuel, vibration_rms, fault_injected
FROM readings WHERE ts IS NOT NULL AND first_copy
