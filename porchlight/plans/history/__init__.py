"""Maintenance, data quality checks and change tracking for the listing table."""
