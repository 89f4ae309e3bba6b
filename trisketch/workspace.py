"""Materialize intermediate results on reliable storage that survives executor loss.

Results that are read more than once, or feed the next iteration of a loop, are stored under ``spark.checkpoint.dir``.
Rows are counted during the write, and the row count determines whether a result can be broadcast.
"""

import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trisketch.session import get_broadcast_row_limit, get_shuffle_partitions
from trisketch.sources.location import TemporaryFolder

LOCAL_DIR_ENV_VAR = "TRISKETCH_LOCAL_DIR"


@dataclass(frozen=True)
class MaterializedResult:
    """A materialized DataFrame with its row count and any other metrics observed while computing it."""

    rows: DataFrame
    figures: Mapping[str, Any]

    @property
    def size(self) -> int:
        return self.figures["size"]

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= get_broadcast_row_limit(self.rows.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a join hint based on its row count."""
        return with_join_hint(self.rows, self.size)


@dataclass(frozen=True)
class MaterializedTable(MaterializedResult):
    """A materialized result backed by its own temporary directory."""

    folder: TemporaryFolder

    def discard(self) -> None:
        """Free the storage early. DataFrames derived from this table must not be evaluated afterwards."""
        self.folder.discard()


def with_join_hint(rows: DataFrame, size: int) -> DataFrame:
    """Hint the cheapest safe join strategy for a DataFrame of at most ``size`` rows.

    Small inputs are broadcast. If the rows per shuffle partition are well below the broadcast limit, a shuffle hash
    join avoids the sort. Otherwise the choice is left to Spark, whose sort-merge join can spill to disk.
    """
    spark = rows.sparkSession
    if size <= get_broadcast_row_limit(spark):
        return F.broadcast(rows)
    return (
        rows.hint("shuffle_hash")
        if 2 * size <= get_broadcast_row_limit(spark) * get_shuffle_partitions(spark)
        else rows
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and write them to a reliable checkpoint."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` on the executors for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def store(rows: DataFrame, **metrics: str) -> MaterializedResult:
    """Checkpoint ``rows``, evaluating the SQL aggregates in ``metrics`` during the same pass."""
    observed_df, observation = _observe_metrics(rows, metrics)
    checkpointed_df = materialize(observed_df)
    return MaterializedResult(checkpointed_df, observation.get)


def materialize_as_table(rows: DataFrame, **metrics: str) -> MaterializedTable:
    """Like ``store``, but write a temporary Parquet table. Use this for the state of an iterative algorithm.

    A checkpoint inherits its plan's size estimate, which joins multiply on every iteration until query planning
    stalls. Reading back a written table resets the estimate to the actual size.
    """
    spark = rows.sparkSession
    folder = create_temporary_folder(spark)
    observed_df, observation = _observe_metrics(rows, metrics)
    observed_df.write.mode("append").parquet(folder.path)
    return MaterializedTable(
        spark.read.schema(rows.schema).parquet(folder.path), observation.get, folder
    )


def union_tables(tables: Sequence[MaterializedTable]) -> DataFrame:
    """Union tables that share a schema by reading them in a single scan."""
    first_df = tables[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(table.folder.path for table in tables)
    )


def get_shared_root(spark: SparkSession) -> str:
    """The library's folder under ``spark.checkpoint.dir``.

    Only a local session may leave that unset. It then uses the folder in ``TRISKETCH_LOCAL_DIR``, or its warehouse.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if not current_dir:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        local_dir = (
            os.environ.get(LOCAL_DIR_ENV_VAR)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
        )
        sc.setCheckpointDir(configured_dir or local_dir)
        current_dir = sc.getCheckpointDir()
    return f"{(configured_dir or current_dir).rstrip('/')}/trisketch"


def resolve_output_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return ``path`` if given, otherwise a unique path under the shared root. The directory is never cleaned up."""
    return str(path) if path else f"{get_shared_root(spark)}/output-{uuid.uuid4().hex}"


def create_temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary directory under the shared root that lasts until the application exits."""
    return TemporaryFolder(spark, get_shared_root(spark))


def _observe_metrics(
    rows: DataFrame, metrics: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    aggregates = (
        F.expr(f"{sql_expr} AS {name}")
        for name, sql_expr in {**metrics, "size": "count(*)"}.items()
    )
    return rows.observe(observation, *aggregates), observation
