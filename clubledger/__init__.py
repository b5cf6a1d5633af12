"""Subscription and attendance analytics for membership businesses, on Apache Spark."""

__version__ = "0.1.0"
