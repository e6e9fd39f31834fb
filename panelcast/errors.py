"""Exceptions raised by the library."""


class DataError(ValueError):
    """Raised when data fails a validation check, aborting the job before it publishes output."""
