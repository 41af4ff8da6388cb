"""Clickstream analytics for a web shop's action log, as Spark DataFrame jobs."""

__version__ = "0.1.0"
