"""Ingestion of report pages into the listing table and its auxiliary tables."""
