SELECT DISTINCT patient_id, modified_date FROM latest_addresses
