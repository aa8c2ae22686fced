"""Reusable DataFrame operators: deduplication, merges, constraints, top-k, graphs, similarity."""
