"""Detect attacks on user accounts."""
