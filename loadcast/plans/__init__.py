"""Batch jobs that read from paths, combine operators and write their results."""
