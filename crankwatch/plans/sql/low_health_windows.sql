SELECT * EXCLUDE (is_low) FROM score_windows WHERE is_low
