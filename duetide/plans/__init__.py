"""Batch jobs. Each takes a session and a source, and returns its result as a DataFrame."""
