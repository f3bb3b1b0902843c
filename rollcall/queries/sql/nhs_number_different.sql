SELECT * FROM reconcile WHERE category = 'nhs_number' AND kind = 'different'
