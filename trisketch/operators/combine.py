"""Union and join helpers for combining aggregated DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join_all(
    dfs: Iterable[DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Full outer join all DataFrames on ``keys`` in a single shuffle.

    Each input must have at most one row per key. Without keys, this combines single-row summaries.
    """
    unioned = union_by_name(dfs)
    agg_exprs = (
        F.expr(f"max(`{name}`) AS `{name}`")
        for name in unioned.columns
        if name not in keys
    )
    return unioned.groupBy(*keys).agg(*agg_exprs)


def with_global_aggregates(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Add table-wide aggregates to every row. Use only on tables whose size is bounded by a parameter."""
    collected_rows = F.collect_list(F.struct(*rows.columns)).alias("_rows")
    aggregated = rows.agg(
        collected_rows, *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
    )
    return aggregated.select(F.inline("_rows"), *aggregates)


def fill_missing_indices(rows: DataFrame, column: str, count: int) -> DataFrame:
    """Return one row per value of ``column`` from 0 to ``count - 1``, zero-filling those missing from ``rows``."""
    indices = rows.sparkSession.range(count, numPartitions=1).select(
        F.col("id").cast("int").alias(column)
    )
    return full_outer_join_all([indices, rows], [column]).fillna(0)
