"""Batch jobs that read from storage, apply transformations and write the results."""
