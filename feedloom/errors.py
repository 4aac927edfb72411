"""Custom exceptions raised by jobs."""


class FeedloomError(Exception):
    """Base class for all Feedloom exceptions."""


class LayoutError(FeedloomError, ValueError):
    """Raised when an input is missing a required column or its source has no declared layout."""


class LoadRejectedError(FeedloomError):
    """Raised when a strict load encounters invalid input. Published tables are left unchanged."""


class PublishConflictError(FeedloomError):
    """Raised when a concurrent writer publishes to the same warehouse first. The failed write publishes nothing."""
