"""Warehouse datasets: validated staging tables, the shared core layer and the dashboard reports."""
