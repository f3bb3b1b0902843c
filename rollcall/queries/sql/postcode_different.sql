SELECT * FROM reconcile WHERE category = 'postcode' AND kind = 'different'
