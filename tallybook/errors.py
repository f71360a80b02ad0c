"""Errors that callers are expected to handle."""


class TallybookError(Exception):
    """Base class for all expected Tallybook errors."""


class NotFound(TallybookError, LookupError):
    """The requested run, order or input line does not exist."""


class InvalidRequest(TallybookError, ValueError):
    """The request is malformed or not allowed in the current state."""


class ChecksumMismatch(TallybookError):
    """Stored data no longer matches its recorded checksum."""


class RunFailed(TallybookError):
    """A run ended with an error rather than a validation result for its batch."""


class LockTimeout(TallybookError, TimeoutError):
    """Timed out waiting for a lock held by another worker."""
