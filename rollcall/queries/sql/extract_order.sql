SELECT ordinal, patient_id, (ordinal + 449999) // 450000 AS file_no FROM cohort_extract
