SELECT engine_id, count(*) AS eval_readings, count(*) FILTER (fault_injected) AS eval_faults,
       sum(critical)::BIGINT AS critical_anomalies, sum(warning)::BIGINT AS warning_anomalies,
       count(*) FILTER (critical > 0 AND fault_injected) AS caught_faults,
       count(*) FILTER (critical > 0 AND NOT fault_injected) AS false_alarms
FROM (
    SELECT row_no, engine_id, fault_injected, count(*) FILTER (abs(z) >= 3) AS critical,
           count(*) FILTER (abs(z) >= 2 AND abs(z) < 3) AS warning
    FROM zscores WHERE basis = 'holdout' AND NOT in_opening GROUP BY ALL
)
GROUP BY engine_id
