-- Per batch and answered patient, their matched records and those that found them.
SELECT batch_date, patient_id, hospital, count(*) AS answers, count(traced_nhs_no) AS found,
    min(received_at) AS first_received_at
FROM matched_records
GROUP BY ALL
