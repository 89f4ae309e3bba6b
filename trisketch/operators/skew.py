"""Salted joins for skewed data, where one key may account for a large share of the rows.

Rows of a hot key are assigned to shards by a hash of their content, and the other side's rows for that key are
replicated to every shard. Salts are therefore deterministic across task retries, but identical rows share a shard,
so deduplicate or aggregate them first. Salting only redistributes work and never changes the result of the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.session import get_broadcast_row_limit, get_shard_row_limit
from trisketch.workspace import with_join_hint, store

# Limits on the broadcast list of hot keys and on the replication factor per key. A key that is cut from the list
# holds at most 1 / MAX_HOT_KEYS of the rows and is joined without salting.
MAX_HOT_KEYS = 100_000
MAX_SHARDS = 50_000


def hot_keys(
    rows: DataFrame, key: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the keys with too many rows for one task, each with its number of ``_shards``.

    Rows are counted by key. If they are already aggregated to one per key, pass the count column as ``weight``.
    """
    if weight is None:
        rows, weight = rows.groupBy(*key).count(), "count"
    shard_row_limit = get_shard_row_limit(rows.sparkSession)
    return (
        rows.filter(F.col(weight) > shard_row_limit)
        .orderBy(F.desc(weight), *key)
        .limit(MAX_HOT_KEYS)
        .select(
            *key,
            F.least(F.ceil(F.col(weight) / shard_row_limit), F.lit(MAX_SHARDS)).alias(
                "_shards"
            ),
        )
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    hot_left: DataFrame | None = None,
    hot_right: DataFrame | None = None,
    right_size: int | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting the ``hot_keys`` of one or both sides to distribute them across tasks.

    The hot keys may use any subset of the join columns. Only an inner join can salt its right side.
    If ``right_size`` is within the broadcast limit, there is no shuffle and salting is skipped.
    Instead of a size, ``strategy`` may specify a Spark join hint.
    """
    if hot_right is not None and how != "inner":
        raise ValueError(f"a {how} join cannot spread its right side")
    if right_size is not None and right_size <= get_broadcast_row_limit(
        right.sparkSession
    ):
        hot_left = hot_right = None
    salt_columns = []
    if hot_left is not None:
        left = _salt_rows(left, hot_left, "_left_shard")
        right = _replicate_across_salts(right, hot_left, "_left_shard")
        salt_columns.append("_left_shard")
    if hot_right is not None:
        left = _replicate_across_salts(left, hot_right, "_right_shard")
        right = _salt_rows(right, hot_right, "_right_shard")
        salt_columns.append("_right_shard")
    if strategy:
        right = right.hint(strategy)
    return left.join(
        right if right_size is None else with_join_hint(right, right_size),
        [*on, *salt_columns],
        how,
    ).drop(*salt_columns)


class SkewAwareLookup:
    """A materialized lookup table with one row per key, for joining to rows with a skewed key distribution.

    Column ``weight`` holds the number of those rows per key. The table is broadcast if its row count allows.
    Otherwise it uses a shuffle join, salted if any key is hot. ``metrics`` are computed during materialization.
    """

    def __init__(
        self, table: DataFrame, key: Sequence[str], weight: str, **metrics: str
    ):
        self.key = list(key)
        self.weight = weight
        metrics |= {
            "heaviest": f"coalesce(max({weight}), 0)",
            "total": f"coalesce(sum({weight}), 0)",
        }
        self.stored = store(table, **metrics)
        self.rows = self.stored.rows
        self.is_skewed = self.stored.figures["heaviest"] > get_shard_row_limit(
            table.sparkSession
        )

    def hot_keys(self, *column_names: str) -> DataFrame | None:
        """Return the hot keys under the given column names, or None if there are none."""
        return (
            hot_keys(self.rows, self.key, self.weight).toDF(*column_names, "_shards")
            if self.is_skewed
            else None
        )

    def hot_keys_among(self, rows: DataFrame, key: Sequence[str]) -> DataFrame | None:
        """Return the hot keys of ``rows`` for a ``key`` prefixed by this table's key, or None if there can be none.

        Only rows whose key prefix is hot in this table are counted, so very little data is shuffled.
        """
        key_prefix = list(key[: len(self.key)])
        hot_prefixes = self.hot_keys(*key_prefix)
        return (
            None
            if hot_prefixes is None
            else hot_keys(
                rows.join(F.broadcast(hot_prefixes), key_prefix, "left_semi"), key
            )
        )

    def attach(
        self, rows: DataFrame, on: Sequence[str], how: str = "left", /, **columns: str
    ) -> DataFrame:
        """Join ``rows`` to this table using their ``on`` columns. Each ``name="column"`` adds that column as ``name``."""
        table = self.rows.select(*self.key, *columns.values()).toDF(*on, *columns)
        return salted_join(
            rows,
            table,
            on,
            how,
            hot_left=self.hot_keys(*on),
            right_size=self.stored.size,
        )

    def attach_to_ends(self, edges: DataFrame, column: str) -> DataFrame:
        """Look up a vertex column for both endpoints of each edge, as ``src_<column>`` and ``dst_<column>``."""
        for endpoint in ("src", "dst"):
            edges = self.attach(edges, [endpoint], **{f"{endpoint}_{column}": column})
        return edges


def _with_shard_counts(rows: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    return rows.join(
        F.broadcast(hot_keys_df),
        [column for column in hot_keys_df.columns if column != "_shards"],
        "left",
    )


def _salt_rows(rows: DataFrame, hot_keys_df: DataFrame, salt_column: str) -> DataFrame:
    hashable_columns = [column for column, dtype in rows.dtypes if "map<" not in dtype]
    shard = F.when(
        F.isnotnull("_shards"), F.pmod(F.xxhash64(*hashable_columns), "_shards")
    ).otherwise(0)
    return (
        _with_shard_counts(rows, hot_keys_df)
        .withColumn(salt_column, shard)
        .drop("_shards")
    )


def _replicate_across_salts(
    rows: DataFrame, hot_keys_df: DataFrame, salt_column: str
) -> DataFrame:
    all_shards = F.expr("explode(sequence(0, coalesce(_shards, 1) - 1))")
    return (
        _with_shard_counts(rows, hot_keys_df)
        .withColumn(salt_column, all_shards)
        .drop("_shards")
    )
