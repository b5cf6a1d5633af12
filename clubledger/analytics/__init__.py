"""Retention, revenue and engagement analyses that extend the standard reports."""
