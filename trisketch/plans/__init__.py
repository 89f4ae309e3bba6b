"""Predefined queries that apply operators and jobs to the input tables with the standard parameters.

Each query takes a SparkSession and the input table directory, and returns a DataFrame. Queries that write tables or
state also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. A streaming
query resumes when rerun with the same ``output_dir``. Each module has a companion ``*_sql`` module with equivalent
DuckDB SQL queries, which the tests use as the reference.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

MODULES = (
    "edge_lists",
    "triangle_counts",
    "edge_files",
    "graph_structure",
    "graph_updates",
    "frequencies",
    "sketches",
    "item_streams",
    "line_streams",
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all predefined queries, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{name}") for name in MODULES)
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
