"""Structured Streaming jobs.

No job sets a watermark: pages and mail can arrive days late, and results must not depend on arrival time.
"""
