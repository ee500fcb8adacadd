"""Preparation of language-model training data: counting, filtering, deduplication, mixing and encoding."""
