"""Reusable DataFrame operators: cleaning, deduplication, ranking, keys and joins."""
