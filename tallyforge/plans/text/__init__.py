"""Text processing jobs for document collections."""

__all__ = []
