"""Exceptions that fail a job before it publishes incorrect data."""


class SchemaConflictError(ValueError):
    """Raised when columns cannot be merged without data loss or ambiguity."""


class DataQualityError(RuntimeError):
    """Raised when data violates a constraint that a job depends on."""
