"""DataFrame operators shared across jobs."""
