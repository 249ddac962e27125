"""Batch jobs that run operators and write the results to caller-provided paths."""
