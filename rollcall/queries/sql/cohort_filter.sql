SELECT patient_id, group_id FROM group_patients WHERE group_id IN (123, 141)
