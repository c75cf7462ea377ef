"""Reusable DataFrame operators: windows, deduplication, ranking, graphs."""
