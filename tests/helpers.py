"""Test helpers for building small inputs and comparing results."""

import importlib
import math
import os
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trisketch.plans import catalog
from trisketch.sources.tables import SCHEMAS

LONG_MAX = 2**63 - 1
LONG_MIN = -(2**63)

QUERIES = catalog()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def create_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark, rows, schema):
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def create_edges_df(spark, edges):
    return create_df(spark, edges, "src BIGINT, dst BIGINT")


def create_items_df(spark, items):
    return create_df(spark, [(item,) for item in items], "item BIGINT")


def append_parquet_file(directory, rows, schema):
    """Append a Parquet part file to a directory, with a later modification time than the existing parts."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    part_index = len(list(directory.iterdir()))
    path = directory / f"part-{part_index:05d}.parquet"
    pq.write_table(create_arrow_table(rows, schema), path)
    os.utime(path, (1_700_000_000 + part_index,) * 2)


def append_to_table(data_dir, table_name, rows):
    append_parquet_file(
        Path(data_dir) / f"{table_name}.parquet", rows, SCHEMAS[table_name]
    )


def collect_sorted(df):
    return _sort_rows(df.collect())


def assert_rows_equal(df, expected):
    """Assert that the rows match, ignoring order and comparing floats to nine significant digits."""
    actual = collect_sorted(df)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_equal(*values)
            for values in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} should be {expected_row}"


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the tables in ``data_dir`` and return its (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.execute(statement)
        duckdb_dtypes = [
            (name, str(dtype).lower()) for name, dtype, *_ in result.description
        ]
        return [
            (name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in duckdb_dtypes
        ], result.fetchall()


def assert_matches_sql(df, data_dir, statement):
    expected_dtypes, expected_rows = run_sql(data_dir, statement)
    assert df.dtypes == expected_dtypes
    assert_rows_equal(df, expected_rows)


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def unreadable(paths):
    """Corrupt the files for the duration of a ``with`` block so that any attempt to load them fails."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


def _sort_rows(rows):
    def sort_key(row):
        exact_values_first = sorted(
            row, key=lambda value: value is None or isinstance(value, float)
        )
        return [
            repr(value) if not isinstance(value, float) else f"{value:.6e}"
            for value in map(_normalize_value, exact_values_first)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _normalize_value(value):
    """Convert integral values to ``int`` so they sort the same regardless of numeric type."""
    is_integral = (
        not isinstance(value, str) and hasattr(value, "__int__") and value == int(value)
    )
    return int(value) if is_integral else value


def _values_equal(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
