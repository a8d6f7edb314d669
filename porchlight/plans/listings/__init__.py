"""Extracts listing records from report pages and audits the report layout."""
