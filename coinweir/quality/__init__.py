"""Data quality checks and reports on received, invalid and missing data."""
