"""Streaming jobs over text lines that are each expected to contain one integer.

Each line has a ``port``, which identifies its stream, and a ``line_text``. An optional ``batch_no`` records the
batch in which it was received, and defaults to the ID of the micro-batch that delivers it.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trisketch.functions.numeric import sums
from trisketch.functions.parsing import (
    malformed,
    parse_item_lines,
    filter_valid_lines,
    clear_valid_line_text,
)
from trisketch.sources.running_tables import MergeOnReadTable
from trisketch.sources.table_store import (
    Transaction,
    TableLayout,
    Partition,
    Snapshot,
    TableStore,
)
from trisketch.streaming.runner import (
    AVAILABLE_NOW,
    TriggerPolicy,
    get_committed_batch_count,
    run_stream,
)
from trisketch.validation import require_positive
from trisketch.workspace import cached

BATCH_KEYS = ("port", "batch_no")
MIN_BATCH_NO = -(2**63)
MAX_BATCH_NO = 2**63 - 1


@dataclass(frozen=True)
class BatchRangePartitioning:
    """Partitions a table by ``port`` and ``stretch``, a range of ``batches`` consecutive batch numbers."""

    batches: int = 128

    def __post_init__(self) -> None:
        require_positive(batches=self.batches)

    @property
    def layout(self) -> TableLayout:
        return TableLayout(
            {"port": "port", "stretch": f"batch_no DIV {self.batches}"}, ["batch_no"]
        )

    def number_of(self, batch_no: int) -> int:
        """Return the ``stretch`` partition value of a batch. Rounds toward zero to match SQL's ``DIV``."""
        return (
            batch_no // self.batches if batch_no >= 0 else -(-batch_no // self.batches)
        )

    def between(self, first: int = MIN_BATCH_NO, last: int = MAX_BATCH_NO) -> Column:
        """Return a filter on the inclusive batch range that enables partition pruning and row group skipping."""
        bounds_sql = f"BETWEEN bigint({first:d}) DIV {self.batches} AND bigint({last:d}) DIV {self.batches}"
        return F.expr(f"stretch {bounds_sql}") & F.col("batch_no").between(first, last)

    def onward_from(
        self, batches_df: DataFrame, partitions: Iterable[Partition]
    ) -> set[Partition]:
        """Return the ``partitions`` that may contain a batch in ``batches_df`` or a later batch of the same port."""
        affected_partitions = self.layout.partitions_of(
            batches_df.dropna(subset=list(BATCH_KEYS))
        )
        min_range_by_port = dict(sorted(affected_partitions, reverse=True))
        non_null_partitions = (
            partition for partition in partitions if None not in partition
        )
        return {
            (port, range_no)
            for port, range_no in non_null_partitions
            if port in min_range_by_port and range_no >= min_range_by_port[port]
        }


@dataclass(frozen=True)
class BatchWindows:
    """Sliding windows of ``batches`` consecutive batches, where window n starts at batch ``n * every``."""

    batches: int
    every: int

    def __post_init__(self) -> None:
        require_positive(batches=self.batches, every=self.every)
        if self.batches % self.every:
            raise ValueError(
                f"a window of {self.batches} batches must be a multiple of its step, {self.every}"
            )

    @property
    def overlap(self) -> int:
        """The number of earlier windows that are still open when a new window starts."""
        return self.batches // self.every - 1

    def last_with(self, batch_col: str) -> Column:
        """Return the number of the last window that contains the batch in ``batch_col``."""
        return F.expr(
            f"{batch_col} DIV {self.every} - int({batch_col} % {self.every} < 0)"
        )

    def with_earlier_ones(self, rows: DataFrame, window_col: str) -> DataFrame:
        """Explode each row into one row per window containing it, given its last window in ``window_col``."""
        window_numbers = F.expr(
            f"sequence(coalesce(try_subtract({window_col}, {self.overlap}), {MIN_BATCH_NO}L), {window_col})"
        )
        return rows.withColumn(window_col, F.explode(window_numbers))


def ingest_lines(
    lines: DataFrame,
    path: str,
    strict: bool = False,
    trigger: TriggerPolicy = AVAILABLE_NOW,
) -> Snapshot:
    """Append each line exactly once: parsed to the ``items`` table or, if malformed, unchanged to ``quarantine``.

    With ``strict``, a malformed line fails the job and its micro-batch is not committed.
    """

    def apply_batch(batch_df: DataFrame, txn: Transaction) -> None:
        with cached(clear_valid_line_text(parse_item_lines(batch_df))) as parsed_df:
            txn.in_parallel(
                txn.append,
                items=filter_valid_lines(parsed_df, strict),
                quarantine=malformed(parsed_df),
            )

    return run_stream(lines, TableStore(lines.sparkSession, path), apply_batch, trigger)


def log_batch_sizes(
    lines: DataFrame, path: str, trigger: TriggerPolicy = AVAILABLE_NOW
) -> DataFrame:
    """Write each batch's line count to the ``counts`` table and return the ``batch_sizes`` of that table."""
    counts_table = MergeOnReadTable(
        "counts",
        lambda rows: rows.groupBy(*BATCH_KEYS).agg(*sums("batch_size")),
        BatchRangePartitioning().layout,
    )

    def apply_batch(batch_df: DataFrame, txn: Transaction) -> None:
        counts_table.add(
            txn,
            with_batch_no(batch_df, txn)
            .groupBy(*BATCH_KEYS)
            .agg(F.count("*").alias("batch_size")),
        )

    keys_df = lines.select(
        *(column for column in BATCH_KEYS if column in lines.columns)
    )
    return batch_sizes(
        run_stream(
            keys_df, TableStore(lines.sparkSession, path), apply_batch, trigger
        ).read("counts")
    )


def batch_sizes(counts: DataFrame, *extra_count_cols: str) -> DataFrame:
    """Aggregate partial counts into one ``port, batch_no, batch_size, running_total`` row per batch."""
    sizes_df = counts.groupBy(*BATCH_KEYS).agg(*sums("batch_size", *extra_count_cols))
    return sizes_df.withColumn(
        "running_total",
        F.sum("batch_size").over(Window.partitionBy("port").orderBy("batch_no")),
    )


def with_batch_no(lines: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add the ID of the next micro-batch as ``batch_no``, unless the column already exists."""
    if "batch_no" in lines.columns:
        return lines
    return lines.withColumn(
        "batch_no", F.lit(get_committed_batch_count(snapshot)).cast("bigint")
    )
