"""Streaming and batch jobs over a topic of user profiles."""

__version__ = "0.1.0"
