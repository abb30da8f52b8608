"""Custom exceptions raised by jobs."""


class RejectedInputError(ValueError):
    """Raised when invalid input cannot be skipped, such as in strict mode."""


class ConfigurationError(RuntimeError):
    """Raised when a required setting is missing."""
