SELECT * FROM reconcile
