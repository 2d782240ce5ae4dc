"""Custom exceptions raised by the jobs."""


class DataQualityError(RuntimeError):
    """The source is malformed, or a critical quality check failed."""
