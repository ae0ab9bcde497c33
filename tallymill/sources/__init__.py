"""Readers for input tables, CSV files and downloaded archives."""
