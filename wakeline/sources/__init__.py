"""I/O for input tables, CSV files, zip archives, web services and persisted results."""
