"""Data sources and sinks: schemas, line formats, endpoints and tables."""
