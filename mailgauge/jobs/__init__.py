"""Batch jobs that read from the given paths, apply the operators and update stored tables.

Every job is safe to rerun after a failure. Concurrent runs must not write to the same store.
"""
