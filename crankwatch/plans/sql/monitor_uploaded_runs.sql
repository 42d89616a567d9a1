WITH good_lines AS (
    SELECT engine_id, upload_id, line_no, label_text,
           row_number() OVER (file ORDER BY ts, line_no) <= least(360, count(*) OVER file // 4) AS in_opening
    FROM checked_lines JOIN upload_files USING (upload_id)
    WHERE ends_with(object_key, '.csv') AND NOT has_surplus AND NOT has_junk AND ts IS NOT NULL
    WINDOW file AS (PARTITION BY upload_id)
), judged_cells AS (
    SELECT *, if(fitted, weight, 0) AS share, count(trained) OVER series > 1 AS has_baseline,
           round(abs(value - avg(trained) OVER series) / nullif(stddev_samp(trained) OVER series, 0), 9) AS z,
           min(trained) OVER series < max(trained) OVER series AS varies
    FROM (
        SELECT *, if(in_opening AND label_text IN ('False', '0'), value, NULL) AS trained
        FROM good_lines
        JOIN (SELECT *, item AS upload_id FROM sensor_scores WHERE kind = 'upload') USING (upload_id, line_no)
    )
    WINDOW series AS (PARTITION BY upload_id, sensor)
), judged_lines AS (
    SELECT engine_id, upload_id, label_text, count(*) FILTER (varies AND z >= 3) AS critical,
           count(*) FILTER (varies AND z >= 2 AND z < 3) AS warning,
           bool_or(has_baseline AND (value IS NOT NULL OR NOT varies)) AS has_zscore,
           greatest(0, list_reduce(list(score * share ORDER BY score_order), lambda a, b: a + b)
               / nullif(list_reduce(list(share ORDER BY score_order), lambda a, b: a + b), 0)
               - list_reduce(list(if(score < 20, 40 * share, 0) ORDER BY score_order), lambda a, b: a + b))
               * 100 + 6755399441055744 - 6755399441055744 AS hundredths
    FROM judged_cells GROUP BY engine_id, upload_id, line_no, label_text
)
SELECT engine_id, upload_id AS run_id, count(*) AS total_readings,
       count(*) FILTER (label_text IN ('True', '1')) AS faults_injected,
       sum(critical)::BIGINT AS critical_anomalies, sum(warning)::BIGINT AS warning_anomalies,
       round_even(sum(hundredths) / count(*), 0) / 100 AS avg_health_score, min(hundredths) / 100 AS min_health_score,
       count(*) FILTER (hundredths > 9000) AS optimal_count,
       count(*) FILTER (hundredths BETWEEN 7501 AND 9000) AS good_count,
       count(*) FILTER (hundredths BETWEEN 6001 AND 7500) AS caution_count,
       count(*) FILTER (hundredths BETWEEN 4001 AND 6000) AS alert_count,
       count(*) FILTER (hundredths <= 4000) AS critical_count, bool_or(has_zscore) AS is_judged
FROM judged_lines GROUP BY engine_id, upload_id
