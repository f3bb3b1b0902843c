SELECT * FROM reconcile WHERE category = 'name'
