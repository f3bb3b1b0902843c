SELECT * FROM reconcile WHERE category = 'death_date' AND kind LIKE 'filled%'
