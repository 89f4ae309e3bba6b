"""Batch jobs that process files or incrementally update persisted tables."""
