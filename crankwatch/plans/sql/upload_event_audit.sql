SELECT bucket_name, object_key, coalesce(sent, 0) AS uploads, coalesce(announced, 0) AS notices,
       CASE WHEN sent IS NULL THEN 'unknown_object' WHEN announced = sent THEN 'ok'
            WHEN announced > sent THEN 'repeated' ELSE 'missed' END AS finding
FROM (SELECT bucket_name, object_key, count(*) AS sent FROM upload_files GROUP BY ALL)
FULL JOIN (SELECT bucket_name, object_key, count(*) AS announced FROM notices
           WHERE bucket_name IS NOT NULL AND object_key IS NOT NULL GROUP BY ALL) USING (bucket_name, object_key)
