"""Operators on edge lists, which are DataFrames with BIGINT columns ``src`` and ``dst``."""
