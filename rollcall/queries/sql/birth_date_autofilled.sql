SELECT * FROM reconcile WHERE category = 'birth_date' AND kind LIKE 'filled%'
