SELECT * FROM reconcile WHERE category IN ('birth_date', 'death_date')
