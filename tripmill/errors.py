"""Exceptions raised when a job cannot run or complete successfully."""


class TripmillError(Exception):
    """Base class for all errors explicitly raised by tripmill jobs."""


class PeriodError(TripmillError, ValueError):
    """A period has a malformed date or ends before it starts."""


class SettingsError(TripmillError, ValueError):
    """A required setting is missing or invalid."""


class EmptyPeriodError(TripmillError):
    """A period has no valid trips, which suggests an upstream feed failure rather than a lack of activity."""


class VerificationError(TripmillError):
    """The data read back from storage does not match the job's computed result."""


class LineageError(TripmillError):
    """The job dependency order cannot be resolved from the declared inputs and outputs."""


class ModelError(TripmillError):
    """A model could not be fitted."""
