SELECT threshold,
       count(*) FILTER (peak >= threshold AND fault_injected) AS true_positives,
       count(*) FILTER (peak >= threshold AND NOT fault_injected) AS false_positives,
       count(*) FILTER (peak < threshold AND NOT fault_injected) AS true_negatives,
       count(*) FILTER (peak < threshold AND fault_injected) AS false_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM (SELECT range / 2 AS threshold FROM range(2, 13))
LEFT JOIN (SELECT row_no, fault_injected, coalesce(max(abs(z)), 0) AS peak
           FROM zscores WHERE basis = 'engine' AND NOT in_opening GROUP BY ALL) ON true
GROUP BY threshold
