"""Errors that callers are expected to handle."""


class TillbookError(Exception):
    """Base class for all tillbook errors."""


class SourceColumnsError(TillbookError, ValueError):
    """A required source column is missing or duplicated."""


class SettingError(TillbookError, ValueError):
    """A job received an unknown setting or an invalid value."""


class MissingOutputError(TillbookError, FileNotFoundError):
    """The requested table, export or document has not been published by a completed job."""


class ConvergenceError(TillbookError, RuntimeError):
    """An iterative job did not converge within its iteration limit."""
