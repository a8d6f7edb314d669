"""Extracts login links from mailbox scans and raw messages."""
