"""I/O for raw tables, CSV files, stored tables and their storage locations."""
