SELECT raw.bucket_name, raw.object_key, replace(raw.object_key, 'engine-data', 'processed') AS output_key,
       if(done.object_key IS NULL, 'missing', 'stale') AS reason,
       make_timestamp(epoch_us(raw.last_modified)) AS raw_modified,
       make_timestamp(epoch_us(done.last_modified)) AS output_modified
FROM stored_objects AS raw LEFT JOIN stored_objects AS done
  ON done.bucket_name = raw.bucket_name AND done.object_key = replace(raw.object_key, 'engine-data', 'processed')
WHERE starts_with(raw.object_key, 'engine-data/') AND ends_with(raw.object_key, '.csv')
  AND (done.last_modified >= raw.last_modified) IS NOT TRUE
