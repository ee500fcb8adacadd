"""Whole jobs (read, compute, store) and the named queries built on them."""
