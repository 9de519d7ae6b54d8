"""Exceptions that abort a task."""


class CheckFailed(Exception):
    """A data quality check failed. The task aborted before making any change that depends on the check."""


class TableExists(Exception):
    """The target table of a create-only write already exists."""


class ServiceError(Exception):
    """A web service did not return a usable response."""
