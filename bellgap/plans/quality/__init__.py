"""Data quality reports on invalid and missing data."""
