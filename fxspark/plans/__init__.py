"""Batch jobs: entry points that take paths, run operators and write tables and files."""
