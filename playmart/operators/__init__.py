"""Reusable DataFrame operators: keyed deduplication, dense ids, constraints, top-k, graphs."""
