"""Readers for saved pages, saved emails and the listing table."""
