"""Models trained on historical batches: match weights, risk scores and record linkage."""
