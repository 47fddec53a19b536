"""Reusable DataFrame operators: upserts, validation, joins and graphs."""
