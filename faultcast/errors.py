"""Exceptions raised by faultcast jobs."""


class FaultcastError(Exception):
    """Base class for all errors explicitly raised by this library."""


class MissingInputError(FaultcastError, FileNotFoundError):
    """A table, model or result set expected from an upstream job is missing."""


class InvalidInputError(FaultcastError, ValueError):
    """An input exists but is invalid."""


class NotEnoughDataError(FaultcastError, ValueError):
    """Too few usable rows remain for training or scoring."""


class ConcurrentUpdateError(FaultcastError, RuntimeError):
    """Another writer modified the store after this writer read it."""
