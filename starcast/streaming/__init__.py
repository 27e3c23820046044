"""Structured Streaming jobs that incrementally update tables from an input stream."""
