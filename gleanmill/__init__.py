"""Collect, consolidate and analyze business data with Spark."""

__version__ = "0.1.0"
