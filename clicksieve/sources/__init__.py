"""I/O for CSV files, persisted tables and scratch storage."""
