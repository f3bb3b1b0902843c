"""Analyses of the registry and the lookup exchange, implemented as DataFrame transformations."""
