-- The changes that the latest batch's backfill makes.
SELECT * FROM death_date_changes JOIN latest_batch USING (batch_date) WHERE chosen
