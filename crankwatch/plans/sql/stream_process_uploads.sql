SELECT bucket_name, object_key, * EXCLUDE (bucket_name, object_key, engine_id, is_newest)
FROM upload_figures WHERE is_newest AND starts_with(object_key, 'engine-data/')
