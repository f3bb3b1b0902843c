"""Shared storage: paths, scratch space for intermediate results, and versioned outputs."""
