"""Reusable DataFrame operators for entity resolution, with no dataset-specific tables, columns or paths."""
