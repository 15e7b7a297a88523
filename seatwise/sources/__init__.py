"""Data I/O: schemas, input folders, the rulebook, CSV, JDBC and published tables."""
