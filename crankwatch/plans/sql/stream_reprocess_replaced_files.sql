WITH versions AS (
    SELECT upload_id, bucket_name, object_key, lag(upload_id) OVER in_time AS replaced_upload_id,
           texts[2:] AS new_lines, lag(texts[2:]) OVER in_time AS old_lines,
           lag(mean) OVER in_time AS old_avg_score, mean AS new_avg_score
    FROM upload_texts
    LEFT JOIN (SELECT upload_id, avg(health_score) AS mean FROM scored_lines GROUP BY 1) USING (upload_id)
    WHERE starts_with(object_key, 'engine-data/')
    WINDOW in_time AS (PARTITION BY bucket_name, object_key ORDER BY uploaded_at, upload_id)
), surpluses AS (
    SELECT upload_id, line, sum(sign) AS surplus
    FROM (SELECT upload_id, unnest(new_lines) AS line, 1 AS sign FROM versions
          UNION ALL SELECT upload_id, unnest(old_lines), -1 FROM versions)
    GROUP BY ALL
)
SELECT upload_id, bucket_name, object_key, replaced_upload_id, sum(greatest(surplus, 0))::BIGINT AS lines_added,
       sum(greatest(-surplus, 0))::BIGINT AS lines_removed, old_avg_score, new_avg_score
FROM versions LEFT JOIN surpluses USING (upload_id)
WHERE replaced_upload_id IS NOT NULL
GROUP BY ALL
