"""Exceptions that callers may want to handle separately."""


class MissingTableError(LookupError):
    """Raised when a required table is missing from the source or the warehouse."""


class QualityError(RuntimeError):
    """Raised when a blocking data quality check fails."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modifies a table during a write."""
