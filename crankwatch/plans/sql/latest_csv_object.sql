SELECT bucket_name, object_key, size_bytes, make_timestamp(epoch_us(last_modified)) AS last_modified,
       count(*) OVER (PARTITION BY bucket_name) AS csv_objects
FROM stored_objects WHERE starts_with(object_key, 'engine-data') AND ends_with(object_key, '.csv')
QUALIFY row_number() OVER (PARTITION BY bucket_name ORDER BY stored_objects.last_modified DESC, object_key) = 1
