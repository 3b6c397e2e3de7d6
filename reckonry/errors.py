"""Errors that a caller is expected to handle."""


class InvalidInput(ValueError):
    """The input is incomplete or fails validation. Retrying with the same files will fail again."""


class MissingOutput(LookupError):
    """The requested table, export or report does not exist in the store."""


class ConcurrentWriteError(RuntimeError):
    """Another writer published to the store after this draft was created."""


class ControlTotalMismatch(RuntimeError):
    """The data read back from a database does not match the data written to it."""
