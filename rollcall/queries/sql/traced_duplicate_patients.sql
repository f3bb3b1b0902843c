SELECT traced_nhs_no, patient_id, last_batch AS batch_date,
    count(*) OVER (PARTITION BY traced_nhs_no) AS patient_count
FROM traced_master_upsert
QUALIFY patient_count > 1
