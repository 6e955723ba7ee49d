"""Batch jobs that run plans, write the results to the given paths, and log counts."""
