"""Sync an inventory planner with a merchant's commerce system using Spark."""

from shelfsync.settings import Settings

__all__ = ["Settings"]
