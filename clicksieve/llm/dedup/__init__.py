"""Exact, near-duplicate and embedding-based deduplication."""
