SELECT batch_date, batch_date IN (SELECT batch_date FROM logged_batches) AS is_sent,
    sum(row_count)::BIGINT AS snapshot_rows, count(*) AS patients, count(answers) AS answered,
    count(*) FILTER (found > 0) AS traced, count(*) FILTER (answers > 1) AS answered_twice,
    count(*) - count(answers) AS unanswered,
    (SELECT count(*) FROM response_quarantine q WHERE q.batch_date = s.batch_date)
        AS rejected_records
FROM counted_last_rows s
LEFT JOIN answer_counts USING (batch_date, patient_id)
GROUP BY batch_date
