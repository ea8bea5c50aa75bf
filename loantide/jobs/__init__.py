"""Batch jobs. Each reads and writes tables in a warehouse directory and is safe to rerun."""


class JobFailed(RuntimeError):
    """Raised when a job executes correctly but detects a problem with the data."""
