"""Structured Streaming jobs: keep counts, the index and search answers current as rows arrive."""
