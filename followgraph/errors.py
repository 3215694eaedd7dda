"""Exceptions for user-correctable errors."""


class FollowGraphError(Exception):
    """Base class for all followgraph errors."""


class BadRecordsError(FollowGraphError):
    """Raised when a job in strict mode encounters malformed records."""


class OutputExistsError(FollowGraphError):
    """Raised when the output directory already contains a completed run."""


class IncompleteInputError(FollowGraphError):
    """Raised when the input is the partial output of an interrupted job."""


class MissingSharedDirectoryError(FollowGraphError):
    """Raised when a cluster session does not configure a directory accessible to all executors."""


class UnsupportedLayoutError(FollowGraphError):
    """Raised when the input layout would result in a partial read."""


class NotConvergedError(FollowGraphError):
    """Raised when an algorithm reaches its iteration limit without converging."""
