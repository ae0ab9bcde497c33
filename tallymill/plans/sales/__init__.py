"""Transformations for the video game sales dataset."""
