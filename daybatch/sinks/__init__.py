"""Writers for published tables, logs, CSV output and archives."""
