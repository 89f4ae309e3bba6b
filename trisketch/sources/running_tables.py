"""Two strategies for updating tables incrementally, both built on plain appends and overwrites.

Sums, minima and maxima use merge-on-read: each batch is appended, and rows are aggregated at read time. Reports, whose
rows can be updated or deleted, are partitioned by period, and the partitions affected by a batch are overwritten.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trisketch.session import get_max_segments
from trisketch.sources.table_store import (
    UNPARTITIONED,
    Transaction,
    TableLayout,
    Snapshot,
)
from trisketch.workspace import MaterializedResult


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table whose appended segments are merged at read time by ``combine``, a schema-preserving aggregation.

    A batch therefore writes only its own rows and reads no existing data. A partition is compacted once it reaches the
    segment limit, which bounds both the folders that a reader lists and the rows per key that it aggregates.
    """

    name: str
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows
    layout: TableLayout = UNPARTITIONED

    def add(self, txn: Transaction, rows: DataFrame) -> DataFrame:
        """Append pre-aggregated rows, compact partitions as needed, and return the appended rows as written."""
        written_df = txn.append(self.name, rows, self.layout)
        max_segments = get_max_segments(rows.sparkSession)
        if partitions_to_compact := {
            partition
            for partition, num_segments in txn.pieces(self.name).items()
            if num_segments >= max_segments
        }:
            compacted_df = self.layout.with_partition(
                self.combine(txn.read(self.name, only=partitions_to_compact))
            )
            rebalanced_df = compacted_df.hint(
                "rebalance", *self.layout.partition_by
            ).select(*rows.columns)
            txn.replace(self.name, rebalanced_df, self.layout, partitions_to_compact)
        return written_df

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the merged rows, skipping the shuffle when every partition has a single segment."""
        rows = snapshot.read(self.name)
        return (
            self.combine(rows)
            if max(snapshot.pieces(self.name).values(), default=0) > 1
            else rows
        )


def overwrite_periods(
    txn: Transaction,
    table_name: str,
    layout: TableLayout,
    periods: MaterializedResult,
    rows: DataFrame,
) -> None:
    """Replace a report's data for the given ``periods`` with ``rows``, rewriting only the affected partitions."""
    affected_partitions = (
        layout.partitions_of(periods.rows) if txn.has_table(table_name) else set()
    )
    if affected_partitions:
        unchanged_df = txn.read(table_name, only=affected_partitions).join(
            periods.for_join(), periods.rows.columns, "left_anti"
        )
        rows = rows.unionByName(unchanged_df)
    rebalanced_df = (
        layout.with_partition(rows)
        .hint("rebalance", *layout.partition_by)
        .select(*rows.columns)
    )
    txn.replace(table_name, rebalanced_df, layout, affected_partitions)
