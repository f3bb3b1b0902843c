SELECT * FROM reconcile WHERE category = 'gender' AND kind = 'different'
