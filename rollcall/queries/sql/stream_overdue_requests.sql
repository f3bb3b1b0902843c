SELECT batch_date, patient_id, (batch_date + 7)::TIMESTAMP AS due_at, first_received_at,
    if(answers IS NULL, 'unanswered', 'late') AS status
FROM last_row_per_id
SEMI JOIN logged_batches USING (batch_date)
LEFT JOIN answer_counts USING (batch_date, patient_id)
WHERE answers IS NULL OR first_received_at >= due_at
