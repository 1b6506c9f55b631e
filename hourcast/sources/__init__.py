"""I/O for tables, dump files, databases and the forecast service."""
