"""Statistical and machine learning models of engine behaviour. All models deduplicate their input rows."""
