-- Each cohort patient's last extract row.
SELECT * EXCLUDE (ordinal)
FROM numbered_text
QUALIFY ordinal = max(ordinal) OVER (PARTITION BY patient_id)
