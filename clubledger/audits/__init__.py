"""Data quality checks for the assumptions that the reports depend on."""
