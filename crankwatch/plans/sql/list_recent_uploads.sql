SELECT bucket_name, object_key, round_even(size_bytes * 10 / 1024, 0) / 10 AS size_kb,
       strftime(make_timestamp(modified), '%Y-%m-%d %H:%M:%S') AS last_modified,
       newest - modified <= 168 * 3600000000 AS is_recent
FROM (SELECT *, epoch_us(last_modified) AS modified, max(modified) OVER () AS newest FROM stored_objects)
WHERE starts_with(object_key, 'engine-data')
