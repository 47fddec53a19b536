"""Column expressions used across the reports and loads."""
