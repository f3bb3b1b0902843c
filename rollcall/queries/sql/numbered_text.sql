-- The numbered extract with its values as text.
SELECT ordinal, COLUMNS(* EXCLUDE (ordinal))::VARCHAR FROM cohort_extract
