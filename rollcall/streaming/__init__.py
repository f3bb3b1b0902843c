"""Structured Streaming jobs that update tables incrementally as files and rows arrive.

Responses can arrive months late and none may be dropped, so a watermark could never evict state.
These jobs keep their state in tables instead, and commit each micro-batch exactly once.
"""
