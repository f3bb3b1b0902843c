-- The batch that was sent last, if any was.
SELECT batch_date FROM logged_batches ORDER BY line_no DESC LIMIT 1
