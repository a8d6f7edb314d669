"""Spark ML models trained on the listing history table."""
