"""Structured Streaming jobs over the message log folder."""

__all__ = [
]
