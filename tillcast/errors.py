"""Exception types that callers can handle separately."""


class TillcastError(Exception):
    """Base class for errors raised explicitly by this library."""


class InputError(TillcastError):
    """Raised when an input is missing, lacks required columns or contains no usable data."""


class ValidationError(TillcastError):
    """Raised when tables fail a validation check required for publishing."""


class StageError(TillcastError):
    """Raised when a pipeline stage fails; ``stage`` holds its name."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage


class ConcurrentRunError(TillcastError):
    """Raised when another run holds the lock or has published first."""
