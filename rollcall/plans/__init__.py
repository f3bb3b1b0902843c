"""Jobs that compose operators into end-to-end pipelines and are safe to rerun."""
