SELECT upload_id, engine_id, bucket_name, stored_key,
       (row_number() OVER (object ORDER BY uploaded_at, upload_id))::INT AS version_no,
       version_no = count(*) OVER object AS is_current,
       strlen(file_text) AS size_bytes, sha256(file_text) AS content_sha256,
       count(DISTINCT stored_key) OVER (PARTITION BY bucket_name, folder) AS day_objects
FROM (
    SELECT *, strftime(uploaded_at, 'engine-data/year=%Y/month=%m/day=%d/') AS folder,
           string_split(object_key, '/')[-1] AS name,
           folder || if(ends_with(name, '.html'), 'reports/', '') || name AS stored_key
    FROM upload_texts
)
WINDOW object AS (PARTITION BY bucket_name, stored_key)
