"""Batch jobs that write files or stored tables."""
