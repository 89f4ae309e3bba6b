"""Exact and approximate triangle counting and stream frequency statistics on Apache Spark."""

__version__ = "0.1.0"
