WITH widened AS (
    SELECT row_no, weight, score_order,
           100 - greatest(normal_low - value, value - normal_high, 0) / ((normal_high - normal_low) / 2) * 50 AS unrounded,
           if(value IS NULL, 0, greatest(0, (unrounded * 100 + 6755399441055744 - 6755399441055744) / 100)) AS score
    FROM cells
), sums AS (
    SELECT row_no, list_reduce(list(score * weight ORDER BY score_order), lambda a, b: a + b)
           - list_reduce(list(if(score < 20, 40 * weight, 0) ORDER BY score_order), lambda a, b: a + b) AS total
    FROM widened GROUP BY row_no
), rescored AS (
    SELECT row_no, (greatest(0, total) * 100 + 6755399441055744 - 6755399441055744) / 100 AS new_score FROM sums
)
SELECT engine_id, health_status AS old_status,
       CASE WHEN new_score <= 40 THEN 'CRITICAL' WHEN new_score <= 60 THEN 'ALERT' WHEN new_score <= 75 THEN 'CAUTION'
            WHEN new_score <= 90 THEN 'GOOD' ELSE 'OPTIMAL' END AS new_status,
       count(*) AS readings, avg(health_score) AS old_avg_score, avg(new_score) AS new_avg_score
FROM scored JOIN rescored USING (row_no)
WHERE ts IS NOT NULL AND first_copy
GROUP BY ALL
