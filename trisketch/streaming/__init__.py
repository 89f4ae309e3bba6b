"""Structured Streaming jobs. Each persists its state in a single directory and resumes from it on restart."""
