"""Batch jobs that take table paths, write tables and are safe to rerun."""
