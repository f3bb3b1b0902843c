"""Sources and sinks for the registry, the file exchange and its archive, and the reports."""
