"""Exceptions that abort a job before it publishes any output."""


class NoDataError(RuntimeError):
    """Raised when there is no input data, to avoid overwriting valid tables with empty ones."""
