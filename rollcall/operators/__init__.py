"""DataFrame transformations for the two pipeline stages, and their shared utilities."""
