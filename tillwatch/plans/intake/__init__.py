"""Ingestion of raw lines into typed tables and topics, with data quality checks."""
