"""Transformations of taxi trip records."""
