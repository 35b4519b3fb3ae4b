"""Exceptions that describe invalid input, so jobs can fail fast before causing side effects."""


class TonemillError(Exception):
    """Base class for exceptions raised by this library."""


class MissingColumnError(TonemillError):
    """An input is missing a required column."""


class BundleError(TonemillError):
    """A saved bundle is incomplete or its artifacts are inconsistent."""


class TooLargeError(TonemillError):
    """Data that must fit in memory exceeds its size limit."""


class UsageError(TonemillError):
    """A job was called with missing or invalid arguments, settings or training data."""
