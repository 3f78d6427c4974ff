"""Data I/O: schemas, CSV files, versioned directories, catalog tables and scratch storage."""
