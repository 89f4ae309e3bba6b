"""Readers and writers for tables, edge files, text streams and persisted state."""
