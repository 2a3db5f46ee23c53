"""Reusable DataFrame operators: filters, joins, nearest-time matching, deduplication."""
