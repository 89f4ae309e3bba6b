"""Reports comparing an integer stream's sketch estimates with its exact metrics, at a budget or after every batch."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.hashing import DEFAULT_PRIME, AffineHashes
from trisketch.operators.frequency.histogram import ItemRange
from trisketch.operators.frequency.sketch import SketchSpec
from trisketch.sources.running_tables import overwrite_periods
from trisketch.sources.streams import read_socket_stream
from trisketch.sources.table_store import Transaction, Snapshot
from trisketch.streaming.line_stats import Backlog, LineStats, PortStats
from trisketch.streaming.lines import BATCH_KEYS
from trisketch.streaming.progress import compute_batch_progress
from trisketch.streaming.runner import AVAILABLE_NOW, TriggerPolicy
from trisketch.validation import require_positive
from trisketch.workspace import store

DEFAULT_BUDGET = 10_000_000
LIVE_INTERVAL = "1 second"


class ReportSettings:
    """Configuration for a stream report. Hashes use the first ``depth`` given pairs, or are generated from ``seed``.

    With ``strict``, a line that is not an integer fails the job. Otherwise it is quarantined.
    """

    def __init__(
        self,
        depth: int,
        width: int,
        lo: int,
        hi: int,
        k: int,
        *,
        bucket_pairs: Sequence[tuple[int, int]] | None = None,
        sign_pairs: Sequence[tuple[int, int]] | None = None,
        seed: int = 0,
        prime: int = DEFAULT_PRIME,
        budget: int = DEFAULT_BUDGET,
        strict: bool = False,
    ):
        require_positive(depth=depth, width=width, k=k, budget=budget)
        if bucket_pairs is None and sign_pairs is None:
            self.spec = SketchSpec.draw(depth, width, seed, prime)
        else:
            hash_families = (
                AffineHashes(pairs or (), prime).first(depth)
                for pairs in (bucket_pairs, sign_pairs)
            )
            self.spec = SketchSpec(width, *hash_families)
        self.item_range = ItemRange(lo, hi)
        self.k = k
        self.budget = budget
        self.strict = strict

    def as_columns(self) -> list[Column]:
        """Return ``sketch_depth, sketch_width, range_lo, range_hi, top_k`` as literal columns for the report."""
        return [
            F.lit(self.spec.depth).alias("sketch_depth"),
            F.lit(self.spec.width).alias("sketch_width"),
            F.lit(self.item_range.lo).cast("long").alias("range_lo"),
            F.lit(self.item_range.hi).cast("long").alias("range_hi"),
            F.lit(self.k).alias("top_k"),
        ]


@dataclass(frozen=True)
class StreamReport:
    """The result of ``report_stream``."""

    state: LineStats
    counted: PortStats
    k: int

    def summary(self) -> DataFrame:
        """Return ``port, total_items, range_items, distinct_items, f2_norm, f2_est_norm, avg_rel_error``."""
        return self.counted.summary(self.k)

    def top_items(self) -> DataFrame:
        """Return each port's top ``k`` items as ``port, item, freq_rank, freq, est_freq, rel_error``."""
        return self.counted.top_items(self.k)


def report_stream(
    lines: DataFrame,
    ports: Iterable[int],
    settings: ReportSettings,
    path: str,
    interval: str | None = None,
) -> StreamReport:
    """Consume a line stream until each of the ``ports`` reaches the budget, persisting state at ``path``.

    Without an ``interval``, the job also stops when the available input is exhausted. With one, it waits for more.
    Lines beyond a port's budget are discarded, so the job cannot be resumed with a different budget.
    """
    spark, spec = lines.sparkSession, settings.spec
    line_stats = LineStats(
        spark, path, spec, settings.item_range, settings.strict, budget=settings.budget
    )
    budgets = dict.fromkeys(ports, settings.budget)
    return StreamReport(
        line_stats, line_stats.follow_to_budget(lines, budgets, interval), settings.k
    )


def report_backlog(
    backlog: Backlog, settings: ReportSettings, path: str
) -> StreamReport:
    """Stream each port of a backlog until it reaches the budget or is exhausted, persisting state at ``path``."""
    line_stats = LineStats(
        backlog.table.sparkSession,
        path,
        settings.spec,
        settings.item_range,
        settings.strict,
    )
    return StreamReport(
        line_stats, line_stats.catch_up_to_budget(backlog, settings.budget), settings.k
    )


def report_progress(
    lines: DataFrame,
    settings: ReportSettings,
    path: str,
    trigger: TriggerPolicy = AVAILABLE_NOW,
) -> Snapshot:
    """Consume a line stream without a budget, updating the metrics tables at ``path`` after every micro-batch.

    The ``progress`` table holds the settings and the ``compute_batch_progress`` output for every batch, and
    ``summary`` holds each port's latest metrics. Lines may arrive out of order: late data updates the rows of its
    batch and of all later batches.
    """

    def publish_metrics(txn: Transaction, appended: Mapping[str, DataFrame]) -> None:
        metrics_df = compute_batch_progress(
            txn, appended, settings.spec, settings.k, line_stats.stretches
        )
        updates = store(
            metrics_df.select(
                *BATCH_KEYS,
                *settings.as_columns(),
                *metrics_df.drop(*BATCH_KEYS).columns,
            )
        )
        updated_batches = replace(updates, rows=updates.rows.select(*BATCH_KEYS))
        overwrite_periods(
            txn, "progress", line_stats.stretches.layout, updated_batches, updates.rows
        )
        candidates = txn.with_saved(
            "summary", updates.rows.drop("batch_no", "batch_size")
        )
        latest = F.max_by(F.struct(*candidates.columns[1:]), "total_items").alias(
            "latest"
        )
        txn.replace(
            "summary", candidates.groupBy("port").agg(latest).select("port", "latest.*")
        )

    line_stats = LineStats(
        lines.sparkSession,
        path,
        settings.spec,
        settings.item_range,
        settings.strict,
        top_k=settings.k,
    )
    line_stats.follow(lines, trigger, publish_metrics)
    return line_stats.store.snapshot()


def report_socket(
    spark: SparkSession, host: str, port: int, settings: ReportSettings, path: str
) -> StreamReport:
    """Consume a live text socket in one-second micro-batches until the budget is reached. ``path`` should be new."""
    return report_stream(
        read_socket_stream(spark, host, port), [port], settings, path, LIVE_INTERVAL
    )
