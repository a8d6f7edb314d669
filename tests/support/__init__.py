"""Test data builders and simple, unoptimized reference implementations of the jobs."""
