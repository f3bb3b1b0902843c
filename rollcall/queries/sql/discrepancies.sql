-- The findings that fault the registry.
SELECT * FROM reconcile WHERE kind IN ('missing', 'different')
