SELECT * EXCLUDE (row_count) FROM counted_last_rows
