SELECT * EXCLUDE (is_newest) FROM upload_figures
