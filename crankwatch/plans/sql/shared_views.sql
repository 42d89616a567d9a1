-- Views that the other statements build on. Everything here is DuckDB SQL, written for clarity and not for
-- scale, so that it is an independent check of the Spark plans. Times are plain UTC timestamps.
-- Adding and subtracting 1.5 * 2^52 rounds a double half to even.
WITH
readings AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, reading_id, engine_id, run_id, make_timestamp(epoch_us(ts)) AS ts,
           if(isfinite(rpm), rpm, NULL) AS rpm,
           if(isfinite(temperature_exhaust), temperature_exhaust, NULL) AS temperature_exhaust,
           if(isfinite(temperature_cooling), temperature_cooling, NULL) AS temperature_cooling,
           if(isfinite(pressure_lube), pressure_lube, NULL) AS pressure_lube,
           if(isfinite(pressure_fuel), pressure_fuel, NULL) AS pressure_fuel,
           if(isfinite(vibration_rms), vibration_rms, NULL) AS vibration_rms,
           fault_injected, make_timestamp(epoch_us(received_at)) AS received_at,
           row_number() OVER (PARTITION BY reading_id) = 1 AS first_copy
    FROM engine_readings
),
-- One row per reading and sensor, with the sensor's settings.
cells AS (
    SELECT *, round((value - static_mean) / static_std, 3) AS static_z
    FROM (SELECT * FROM readings UNPIVOT INCLUDE NULLS (value FOR sensor IN (
        rpm, temperature_exhaust, temperature_cooling, pressure_lube, pressure_fuel, vibration_rms)))
    JOIN sensor_specs USING (sensor)
),
upload_texts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(uploaded_at)) AS uploaded_at),
           list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda line: line <> '') AS texts,
           string_split(texts[1], ',') AS header
    FROM upload_files
),
upload_lines AS (
    SELECT upload_id, header, line_no, string_split(line, ',') AS parts,
           nullif(nullif(parts[list_position(header, 'timestamp')], ''), 'NaN') AS timestamp_text,
           parts[list_position(header, 'fault_injected')] AS label_text
    FROM (SELECT upload_id, header, unnest(texts[2:]) AS line, generate_subscripts(texts[2:], 1) AS line_no
          FROM upload_texts)
),
upload_cells AS (
    SELECT upload_id, line_no, sensor_specs.*, list_contains(header, sensor) AS fitted,
           nullif(nullif(parts[list_position(header, sensor)], ''), 'NaN') AS cell,
           NOT regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_junk,
           if(is_junk, NULL, try_cast(cell AS DOUBLE)) AS value,
           round((value - static_mean) / static_std, 3) AS static_z
    FROM upload_lines, sensor_specs
),
checked_lines AS (
    SELECT *, len(parts) > len(header) AS has_surplus,
           regexp_extract(timestamp_text,
               '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):(\d\d))?$',
               ['clock', 'sign', 'hours', 'minutes']) AS stamp,
           try_cast(stamp['clock'] AS TIMESTAMP) - to_minutes(if(stamp['sign'] = '-', -1, 1)
               * coalesce(60 * try_cast(stamp['hours'] AS INT) + try_cast(stamp['minutes'] AS INT), 0)) AS ts
    FROM upload_lines
    JOIN (SELECT upload_id, line_no, coalesce(bool_or(is_junk), false) AS has_junk FROM upload_cells GROUP BY ALL)
    USING (upload_id, line_no)
),
-- The three kinds of thing that get a score: readings, readings on their run's sensors, and uploaded lines.
sensor_scores AS NOT MATERIALIZED (
    SELECT *, greatest(optimal_low - value, value - optimal_high, 0) AS distance,
           100 - distance / ((optimal_high - optimal_low) / 2) * 50 AS unrounded,
           if(value IS NULL, 0, greatest(0, (unrounded * 100 + 6755399441055744 - 6755399441055744) / 100)) AS score
    FROM (
        SELECT 'reading' AS kind, row_no AS item, 0 AS line_no, sensor, value, true AS fitted FROM cells
        UNION ALL
        SELECT 'run', row_no, 0, sensor, value, count(value) OVER (PARTITION BY engine_id, run_id, sensor) > 0
        FROM cells
        UNION ALL
        SELECT 'upload', upload_id, line_no, sensor, value, fitted FROM upload_cells
    ) JOIN sensor_specs USING (sensor)
),
health AS NOT MATERIALIZED (
    SELECT kind, item, line_no, fitted_sensors, penalty,
           CASE WHEN kind = 'reading' THEN weighted WHEN weights > 0 THEN weighted / weights ELSE 0 END AS base,
           (greatest(0, base - penalty) * 100 + 6755399441055744 - 6755399441055744) / 100 AS health_score,
           round(health_score * 100)::BIGINT AS hundredths,
           CASE WHEN health_score <= 40 THEN 'CRITICAL' WHEN health_score <= 60 THEN 'ALERT'
                WHEN health_score <= 75 THEN 'CAUTION' WHEN health_score <= 90 THEN 'GOOD'
                ELSE 'OPTIMAL' END AS health_status
    FROM (
        SELECT kind, item, line_no, count(*) FILTER (fitted)::INT AS fitted_sensors,
               list_reduce(list(if(fitted, score * weight, 0) ORDER BY score_order), lambda a, b: a + b) AS weighted,
               list_reduce(list(if(fitted, weight, 0) ORDER BY score_order), lambda a, b: a + b) AS weights,
               list_reduce(list(if(fitted AND score < 20, 40 * weight, 0) ORDER BY score_order),
                           lambda a, b: a + b) AS penalty
        FROM sensor_scores GROUP BY kind, item, line_no
    )
),
scored AS (
    SELECT readings.*, penalty, health_score, hundredths, health_status
    FROM readings JOIN (FROM health WHERE kind = 'reading') ON item = row_no
),
uploads AS (
    SELECT *, header IS NULL OR upload_id IN (SELECT upload_id FROM checked_lines WHERE has_surplus OR has_junk)
              AS failed,
           row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY uploaded_at DESC, upload_id DESC) = 1
              AS is_newest
    FROM upload_texts
),
scored_lines AS (
    SELECT item AS upload_id, line_no, health_score, hundredths, health_status
    FROM health WHERE kind = 'upload' AND item IN (SELECT upload_id FROM uploads WHERE NOT failed)
),
upload_figures AS (
    SELECT upload_id, engine_id, bucket_name, object_key, is_newest, if(failed, 'failed', 'success') AS outcome,
           if(failed, NULL, count(line_no)) AS total_rows,
           round_even(sum(hundredths) / count(line_no), 0) / 100 AS avg_health_score,
           min(health_score) AS min_health_score,
           if(failed, NULL, count(*) FILTER (health_status = 'OPTIMAL')) AS optimal_count,
           if(failed, NULL, count(*) FILTER (health_status = 'GOOD')) AS good_count,
           if(failed, NULL, count(*) FILTER (health_status = 'CAUTION')) AS caution_count,
           if(failed, NULL, count(*) FILTER (health_status = 'ALERT')) AS alert_count,
           if(failed, NULL, count(*) FILTER (health_status = 'CRITICAL')) AS critical_count
    FROM uploads LEFT JOIN scored_lines USING (upload_id)
    GROUP BY upload_id, engine_id, bucket_name, object_key, is_newest, failed
),
notices AS (
    SELECT event_id, record_no::INT AS record_no, record ->> '$.s3.bucket.name' AS bucket_name,
           url_decode(replace(record ->> '$.s3.object.key', '+', ' ')) AS object_key
    FROM (
        SELECT event_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
        FROM (SELECT DISTINCT event_id, json_extract(try_cast(payload AS JSON), '$.Records[*]') AS records
              FROM upload_events)
    )
),
-- The four ways of choosing the readings that a baseline is learned from.
openings AS NOT MATERIALIZED (
    SELECT 'engine' AS basis, row_no, 0 AS part, row_number() OVER (w ORDER BY ts, reading_id)
           <= least(360, count(*) OVER w // 4) AS in_opening
    FROM readings WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY engine_id)
    UNION ALL
    SELECT 'distinct', row_no, 0, row_number() OVER (d ORDER BY ts, reading_id) <= least(360, count(*) OVER d // 4)
    FROM readings WHERE ts IS NOT NULL AND first_copy WINDOW d AS (PARTITION BY engine_id)
    UNION ALL
    SELECT 'run', row_no, run_id, row_number() OVER (r ORDER BY ts, reading_id) <= least(360, count(*) OVER r // 4)
    FROM readings WHERE ts IS NOT NULL WINDOW r AS (PARTITION BY engine_id, run_id)
    UNION ALL
    SELECT 'holdout', row_no, 0, row_number() OVER (PARTITION BY engine_id ORDER BY ts, reading_id) <= 360
    FROM readings WHERE ts IS NOT NULL
),
zscores AS NOT MATERIALIZED (
    SELECT *, if(std = 0, 0, (value - mean) / std) AS z
    FROM (
        SELECT *, avg(trained) OVER series AS mean,
               if(count(trained) OVER series > 1 AND min(trained) OVER series = max(trained) OVER series,
                  0, stddev_samp(trained) OVER series) AS std
        FROM (SELECT *, if(in_opening AND NOT fault_injected, value, NULL) AS trained
              FROM openings JOIN cells USING (row_no))
        WINDOW series AS (PARTITION BY basis, engine_id, part, sensor)
    )
),
score_windows AS (
    SELECT engine_id, time_bucket(INTERVAL 5 MINUTES, ts) AS window_start,
           window_start + INTERVAL 5 MINUTES AS window_end, count(*) AS readings,
           sum(hundredths) / (100 * count(*)) AS avg_health_score, min(health_score) AS min_health_score,
           round(avg(health_score), 9) < 60 AS is_low
    FROM scored WHERE ts IS NOT NULL AND first_copy GROUP BY 1, 2
),
points AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, ts) AS window_start
    FROM (
        SELECT DISTINCT point_id, metric_name, metric_value, make_timestamp(epoch_us(ts)) AS ts,
               make_timestamp(epoch_us(received_at)) AS received_at,
               list_filter(dimensions, lambda d: d.dim_name = 'EngineId')[1].dim_value AS engine_id
        FROM metric_points
    )
    WHERE engine_id IS NOT NULL AND ts IS NOT NULL AND isfinite(metric_value)
),
point_windows AS (
    SELECT engine_id, window_start + INTERVAL 5 MINUTES AS window_end, avg(metric_value) AS mean,
           round(avg(metric_value), 9) < 60 AS is_low
    FROM points WHERE metric_name = 'HealthScore' GROUP BY 1, 2
)
