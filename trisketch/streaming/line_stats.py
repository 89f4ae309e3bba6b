"""Counts, histograms and sketches of line streams, stored per port and batch and queryable over any batch range.

The tables are partitioned by port and batch range, so a report scans only the files that contain its batches.
"""

import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trisketch.functions.numeric import exact_square, explode_range, sums, total
from trisketch.functions.parsing import (
    malformed,
    parse_item_lines,
    filter_valid_lines,
    clear_valid_line_text,
)
from trisketch.operators.combine import full_outer_join_all
from trisketch.operators.frequency.histogram import (
    ItemRange,
    filter_range,
    item_counts,
    item_frequencies,
    merge_frequencies,
    second_moment,
)
from trisketch.operators.frequency.reports import (
    frequency_summary,
    moment_summary,
    top_k_estimates,
)
from trisketch.operators.frequency.sketch import (
    CountSketch,
    SketchSpec,
    build_sketch,
    merge_sketches,
    row_moments,
)
from trisketch.operators.skew import SkewAwareLookup
from trisketch.sources.running_tables import MergeOnReadTable
from trisketch.sources.table_store import (
    Transaction,
    Partition,
    SettingsMismatchError,
    Snapshot,
    TableStore,
)
from trisketch.streaming.lines import (
    BATCH_KEYS,
    MIN_BATCH_NO,
    MAX_BATCH_NO,
    BatchRangePartitioning,
    BatchWindows,
    batch_sizes,
    with_batch_no,
)
from trisketch.streaming.runner import AVAILABLE_NOW, TriggerPolicy, run_stream
from trisketch.validation import require_positive
from trisketch.workspace import cached, materialize

logger = logging.getLogger(__name__)

Publisher = Callable[[Transaction, Mapping[str, DataFrame]], None]
_ADDITIVE_TABLES = ("counts", "histogram", "sketch")


@dataclass(frozen=True)
class Backlog:
    """Stored lines with a ``batch_no``: the same files as a static ``table`` and as an unordered ``stream``."""

    table: DataFrame
    stream: DataFrame


@dataclass(frozen=True)
class PortStats:
    """The ``totals`` (``total_items`` and ``range_items``), histogram and sketch of the same set of lines.

    All three share the sketch's grouping keys: the port, plus the window if the batches were windowed.
    """

    totals: DataFrame
    freqs: DataFrame
    sketch: CountSketch

    def summary(self, k: int) -> DataFrame:
        """Return the counts, the exact and estimated second moment, and the mean error over the top ``k`` items."""
        counts = self.totals.select(*self.sketch.keys, "total_items", "range_items")
        return frequency_summary(counts, materialize(self.freqs), self.sketch, k)

    def top_items(self, k: int) -> DataFrame:
        """Return the top ``k`` items with their exact and estimated frequencies."""
        return top_k_estimates(materialize(self.freqs), self.sketch, k)

    def moments(self) -> DataFrame:
        """Return the totals with the distinct count and the exact and estimated second moment."""
        return moment_summary(self.totals, self.freqs, self.sketch)

    def moments_by_row(self) -> DataFrame:
        """Return each port's exact statistics joined with the ``row_moment`` of each ``sketch_row``."""
        keys = self.sketch.keys
        exact_moment = second_moment(self.freqs, keys).select(
            *keys, "distinct_items", "f2"
        )
        exact_stats = full_outer_join_all([self.totals, exact_moment], keys)
        per_sketch_row = exact_stats.withColumn(
            "sketch_row", explode_range(self.sketch.spec.depth)
        )
        return per_sketch_row.join(
            row_moments(self.sketch).drop("occurrences"), [*keys, "sketch_row"], "left"
        ).fillna(0)


class LineStats:
    """Maintains the ``counts``, ``histogram`` and ``sketch`` tables by port and batch, and a bad-line ``quarantine``.

    All tables are updated in one atomic commit. Every line counts toward ``batch_size``, but only in-range integers
    are added to the histogram and the sketch. The range, the sketch spec and any extra ``settings`` are persisted,
    and reopening with different ones fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: SketchSpec,
        item_range: ItemRange,
        strict: bool = False,
        stretches: BatchRangePartitioning = BatchRangePartitioning(),
        **settings,
    ):
        base_settings = {
            "sketch": spec.as_settings(),
            "range": asdict(item_range),
            "stretches": asdict(stretches),
        }
        self.store = TableStore(spark, path, {**base_settings, **settings})
        self.stretches = stretches
        self._spec = spec
        self._range = item_range
        self._strict = strict

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "LineStats":
        """Open the statistics at ``path`` with their persisted settings. They can be read while the job is running."""
        settings = dict(TableStore(spark, path).snapshot().settings)
        if "stretches" not in settings:
            raise SettingsMismatchError(f"no line statistics have been saved at {path}")
        spec = SketchSpec.from_settings(settings.pop("sketch"))
        item_range = ItemRange(**settings.pop("range"))
        return cls(
            spark,
            path,
            spec,
            item_range,
            stretches=BatchRangePartitioning(**settings.pop("stretches")),
            **settings,
        )

    def follow(
        self,
        lines: DataFrame,
        trigger: TriggerPolicy = AVAILABLE_NOW,
        publish: Publisher | None = None,
    ) -> None:
        """Ingest a stream of lines, resuming where an earlier call stopped, and log each committed batch's size.

        ``publish`` receives the transaction and the rows just added to each table. Its writes are in the same commit.
        """
        self._follow(lines, trigger, publish=publish)

    def follow_in_stretches(
        self, backlog: Backlog, stretches: int, stop_after: int | None = None
    ) -> None:
        """Ingest a backlog in ``stretches`` consecutive batch ranges, or only the first ``stop_after`` of them.

        Each range runs as a separate stream with its bounds pushed down to the scan. The first call saves the bounds.
        """
        require_positive(stretches=stretches)
        if not self.store.snapshot().has_table("stretches"):
            bounds = F.percentile_approx(
                "batch_no", [n / stretches for n in range(1, stretches + 1)]
            )
            with self.store.commit() as txn:
                txn.replace("stretches", backlog.table.agg(bounds.alias("bounds")))
        lines = backlog.stream
        bounds = [
            *(self.store.read("stretches").first().bounds or [])[:-1],
            MAX_BATCH_NO,
        ]
        for index, upper_bound in enumerate(bounds[:stop_after]):
            self._follow(
                lines.filter(F.col("batch_no") <= upper_bound),
                AVAILABLE_NOW,
                part=f"_stretch_{index}",
            )
            lines = backlog.stream.filter(F.col("batch_no") > upper_bound)

    def follow_to_budget(
        self, lines: DataFrame, budgets: Mapping[int, int], interval: str | None = None
    ) -> PortStats:
        """Ingest a live stream until every port reaches its line budget, and return the statistics ``within`` budget.

        Lines that carry their own ``batch_no`` must arrive in that order. Such a batch can span micro-batches,
        so it is considered complete only once a later batch has started.
        """
        require_positive(budget=min(budgets.values(), default=1))
        may_have_partial_batch = "batch_no" in lines.columns
        budgets_df = _build_budget_table(lines.sparkSession, budgets)

        def all_budgets_reached(snapshot: Snapshot) -> bool:
            counts = snapshot.read("counts")
            if may_have_partial_batch:
                counts = counts.filter(
                    F.col("batch_no") < counts.agg(F.max("batch_no")).scalar()
                )
            return _compute_cutoffs(counts, budgets_df).filter(
                "total_items >= budget"
            ).count() == len(budgets)

        def filter_to_budget(batch_df: DataFrame, snapshot: Snapshot) -> DataFrame:
            if not snapshot.has_table("counts"):
                return batch_df
            reached_cutoffs = _compute_cutoffs(
                snapshot.read("counts"), budgets_df
            ).filter("total_items >= budget")
            return _filter_to_cutoffs(
                batch_df, SkewAwareLookup(reached_cutoffs, ["port"], "recorded")
            )

        self._follow(
            lines, TriggerPolicy(interval, all_budgets_reached), filter_to_budget
        )
        return self.within(budgets_df)

    def catch_up_to_budget(
        self, backlog: Backlog, budgets: DataFrame | int
    ) -> PortStats:
        """Ingest a backlog through the batch that reaches each port's budget, and return those batches' statistics.

        ``budgets`` is a ``port, budget`` DataFrame or one budget for all ports. Backlog files are read in any order,
        so batch sizes are computed up front. Batches past the cutoff are never parsed, and the stream stops once all
        earlier ones are ingested. A budget therefore cannot be increased when the job is resumed.
        """
        sizes = backlog.table.groupBy(*BATCH_KEYS).agg(F.count("*").alias("batch_size"))
        cutoffs = _materialize_cutoffs(sizes, budgets)
        last_batch_no, expected_count = (
            cutoffs.stored.figures[name] or 0 for name in ("last", "due")
        )
        missing_count = expected_count

        def is_complete(snapshot: Snapshot) -> bool:
            nonlocal missing_count
            missing_count = (
                expected_count
                - _filter_to_cutoffs(snapshot.read("counts"), cutoffs, "inner")
                .agg(total("batch_size"))
                .first()[0]
            )
            return missing_count <= 0

        bounded_stream = backlog.stream.filter(F.col("batch_no") <= last_batch_no)
        self._follow(
            bounded_stream,
            TriggerPolicy(until=is_complete),
            lambda batch_df, snapshot: _filter_to_cutoffs(batch_df, cutoffs, "inner"),
        )
        if missing_count > 0:
            raise SettingsMismatchError(
                f"the state at {self.store.root.path} was made with smaller budgets"
            )
        return self._counted(cutoffs)

    def add(self, lines: DataFrame, load: str) -> None:
        """Ingest a static DataFrame of lines with a ``batch_no``. Idempotent: a committed ``load`` is skipped."""
        if not self.store.snapshot().has_load(load):
            with self.store.commit(load) as txn:
                self._record(lines, txn)

    def batch_sizes(self) -> DataFrame:
        """Return ``port, batch_no, batch_size, running_total`` for every non-empty batch."""
        return batch_sizes(self.store.read("counts"))

    def batch_contents(self) -> DataFrame:
        """Return ``batch_size, range_items, distinct_items, sketch_cells`` and summed ``counter_squares`` per batch."""
        tables = self._tables(self.store.snapshot())
        counts, freqs, sketch = (
            self._merge(name, df, BATCH_KEYS) for name, df in tables.items()
        )
        distinct_counts = freqs.groupBy(*BATCH_KEYS).agg(
            F.count("*").alias("distinct_items")
        )
        cell_stats = sketch.groupBy(*BATCH_KEYS).agg(
            F.count("*").alias("sketch_cells"),
            total(exact_square("counter")).alias("counter_squares"),
        )
        return full_outer_join_all(
            [counts, distinct_counts, cell_stats], BATCH_KEYS
        ).fillna(0)

    def overall(self) -> PortStats:
        """Return statistics over all stored batches."""
        return self._by_port(self._tables(self.store.snapshot()))

    def between(
        self,
        first: int = MIN_BATCH_NO,
        last: int = MAX_BATCH_NO,
        ports: Iterable[int] | None = None,
    ) -> PortStats:
        """Return statistics over batches ``first`` through ``last`` for each of ``ports`` with data in that range."""
        return self._by_port(self._chosen(first, last, ports))

    def in_windows(
        self,
        windows: BatchWindows,
        first: int = MIN_BATCH_NO,
        last: int = MAX_BATCH_NO,
        ports: Iterable[int] | None = None,
    ) -> PortStats:
        """Like ``between``, but grouped by port and ``window_no``, for every window containing one of those batches.

        Each batch is read once. Batches that share the same windows are pre-aggregated before being exploded into them.
        """
        keys = ("port", "window_no")

        def assign_windows(name: str, rows: DataFrame) -> DataFrame:
            rows = rows.withColumn("window_no", windows.last_with("batch_no"))
            if not windows.overlap:
                return rows
            return windows.with_earlier_ones(self._merge(name, rows, keys), "window_no")

        filtered_tables = self._chosen(first, last, ports)
        return self._by_port(
            {name: assign_windows(name, df) for name, df in filtered_tables.items()},
            keys,
        )

    def latest(self, num_batches: int) -> PortStats:
        """Return statistics over the last ``num_batches`` batch numbers, ending at the highest across all ports."""
        require_positive(batches=num_batches)
        last_batch_no = self.store.read("counts").agg(F.max("batch_no")).first()[0] or 0
        return self.between(
            max(last_batch_no - num_batches + 1, MIN_BATCH_NO), last_batch_no
        )

    def within(self, budgets: DataFrame | int) -> PortStats:
        """Return statistics for each port with a budget, up to and including the batch that reaches it.

        Later batches are ignored, so the result does not depend on how quickly the stream stopped.
        The totals also include ``budget`` and ``last_batch_no``.
        """
        return self._counted(_materialize_cutoffs(self.store.read("counts"), budgets))

    def compact(self, keep: int) -> None:
        """Merge all but each port's last ``keep`` batches into one batch with the highest merged batch number.

        Totals are preserved and the change is atomic for readers. Afterwards, a budget or report can no longer
        end inside the compacted range. Partitions that contain only later batches are not rewritten.
        """
        require_positive(keep=keep)
        with self.store.commit() as txn:
            recency_rank = F.row_number().over(
                Window.partitionBy("port").orderBy(F.desc("batch_no"))
            )
            batches = batch_sizes(txn.read("counts")).withColumn(
                "is_old", recency_rank > keep
            )
            last_old_batch_no = F.expr(
                "max(batch_no) FILTER (WHERE is_old) AS last_old"
            )
            port_lookup = SkewAwareLookup(
                batches.groupBy("port").agg(last_old_batch_no, *sums("batch_size")),
                ["port"],
                "batch_size",
            )
            affected_partitions = self.stretches.layout.partitions_of(
                batches.filter("is_old")
            )

            def compact_table(name: str, rows: DataFrame) -> DataFrame:
                rows = port_lookup.attach(rows, ["port"], last_old="last_old")
                merged = self._merge(
                    name,
                    rows.withColumn("batch_no", F.greatest("batch_no", "last_old")),
                    BATCH_KEYS,
                )
                return txn.replace(
                    name, merged, self.stretches.layout, affected_partitions
                )

            txn.in_parallel(
                compact_table,
                **{
                    name: txn.read(name, only=affected_partitions)
                    for name in _ADDITIVE_TABLES
                },
            )

    def expire(self, before: int) -> None:
        """Drop the batches numbered below ``before`` and their quarantined lines. They must not receive further lines.

        Reports and budgets then cover only later batches, while published progress remains cumulative from the
        start of the stream. Only the batch range containing ``before`` is read. No files are deleted: the snapshot's
        ``unused_folders`` lists those that can be removed.
        """
        boundary_range_no = self.stretches.number_of(before)
        with self.store.commit() as txn:

            def get_affected_partitions(name: str) -> set[Partition]:
                return {
                    (port, range_no)
                    for port, range_no in txn.pieces(name)
                    if range_no is not None and range_no <= boundary_range_no
                }

            def overwrite_partitions(name: str, rows: DataFrame) -> DataFrame:
                return txn.replace(
                    name, rows, self.stretches.layout, get_affected_partitions(name)
                )

            table_names = (*_ADDITIVE_TABLES, "quarantine")
            is_retained = self.stretches.between(first=before)
            txn.in_parallel(
                overwrite_partitions,
                **{
                    name: txn.read(
                        name, is_retained, only=get_affected_partitions(name)
                    )
                    for name in table_names
                },
            )

    def _follow(
        self,
        lines: DataFrame,
        trigger: TriggerPolicy,
        filter_batch: Callable[
            [DataFrame, Snapshot], DataFrame
        ] = lambda batch_df, snapshot: batch_df,
        part: str = "",
        publish: Publisher | None = None,
    ) -> None:
        def process_batch(batch_df: DataFrame, txn: Transaction) -> DataFrame:
            added_rows = self._record(
                filter_batch(with_batch_no(batch_df, txn), txn), txn
            )
            if publish:
                publish(txn, added_rows)
            return added_rows["counts"]

        run_stream(
            lines,
            self.store,
            process_batch,
            trigger,
            part=part,
            on_commit=_log_saved_batches,
        )

    def _record(self, lines: DataFrame, txn: Transaction) -> dict[str, DataFrame]:
        """Parse and aggregate ``lines``, write the results, and return the rows added to each table."""

        def append_to_table(name: str, rows: DataFrame) -> DataFrame:
            table = MergeOnReadTable(
                name,
                lambda df: self._merge(name, df, BATCH_KEYS),
                self.stretches.layout,
            )
            return table.add(txn, rows)

        with cached(clear_valid_line_text(parse_item_lines(lines))) as parsed:
            items = filter_range(filter_valid_lines(parsed, self._strict), self._range)
            return txn.in_parallel(
                append_to_table,
                counts=item_counts(parsed, self._range, BATCH_KEYS).withColumnRenamed(
                    "total_items", "batch_size"
                ),
                histogram=item_frequencies(items, BATCH_KEYS),
                sketch=build_sketch(items, self._spec, BATCH_KEYS).cells,
                quarantine=malformed(parsed),
            )

    def _counted(self, cutoffs: SkewAwareLookup) -> PortStats:
        last_batch_no, *port_bounds = (
            cutoffs.stored.figures[name] or 0
            for name in ("last", "lowest_port", "highest_port")
        )
        tables = self._tables(
            self.store.snapshot(),
            self.stretches.between(last=last_batch_no)
            & F.col("port").between(*port_bounds),
        )
        stats = self._by_port(
            {
                name: _filter_to_cutoffs(df, cutoffs, "inner")
                for name, df in tables.items()
            }
        )
        cutoffs_df = cutoffs.rows.select("port", "budget", "last_batch_no")
        return replace(
            stats, totals=full_outer_join_all([cutoffs_df, stats.totals], ["port"])
        )

    @staticmethod
    def _tables(
        snapshot: Snapshot, predicate: Column | None = None
    ) -> dict[str, DataFrame]:
        return {name: snapshot.read(name, predicate) for name in _ADDITIVE_TABLES}

    def _chosen(
        self, first: int, last: int, ports: Iterable[int] | None
    ) -> dict[str, DataFrame]:
        predicate = self.stretches.between(first, last)
        if ports is not None:
            predicate &= F.col("port").isin(*ports)
        return self._tables(self.store.snapshot(), predicate)

    def _by_port(
        self, tables: Mapping[str, DataFrame], keys: tuple[str, ...] = ("port",)
    ) -> PortStats:
        counts, freqs, cells = (
            self._merge(name, df, keys) for name, df in tables.items()
        )
        totals = counts.withColumnRenamed("batch_size", "total_items")
        return PortStats(totals, freqs, CountSketch(cells, self._spec, keys))

    def _merge(self, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Aggregate rows of the named table by ``keys``. Rows of non-additive tables are returned unchanged."""
        match name:
            case "counts":
                return rows.groupBy(*keys).agg(*sums("batch_size", "range_items"))
            case "histogram":
                return merge_frequencies(rows, keys=keys)
            case "sketch":
                return merge_sketches(
                    CountSketch(rows, self._spec), keys=keys
                ).cells.drop("sketches")
        return rows


def _build_budget_table(spark: SparkSession, budgets: Mapping[int, int]) -> DataFrame:
    entries = F.from_json(F.lit(json.dumps([*budgets.items()])), "ARRAY<ARRAY<BIGINT>>")
    entries_df = spark.range(1, numPartitions=1).select(
        F.explode(entries).alias("entry")
    )
    return entries_df.selectExpr("int(entry[0]) AS port", "entry[1] AS budget")


def _compute_cutoffs(counts: DataFrame, budgets: DataFrame | int) -> DataFrame:
    """Return ``port, budget``, the cutoff ``last_batch_no``, ``total_items`` through it, and all lines ``recorded``."""
    if isinstance(budgets, int):
        require_positive(budget=budgets)
        sizes = batch_sizes(counts).withColumn("budget", F.lit(budgets).cast("long"))
    else:
        sizes = batch_sizes(counts).join(budgets, "port")
    budget_filter = "FILTER (WHERE running_total - batch_size < budget)"
    return sizes.groupBy("port", "budget").agg(
        F.expr(f"max(batch_no) {budget_filter} AS last_batch_no"),
        F.expr(f"sum(batch_size) {budget_filter} AS total_items"),
        F.expr("sum(batch_size) AS recorded"),
    )


def _materialize_cutoffs(
    counts: DataFrame, budgets: DataFrame | int
) -> SkewAwareLookup:
    """Materialize the cutoffs as a lookup, with bounds for scan pruning and the expected line count (``due``)."""
    bounds = {
        "last": "max(last_batch_no)",
        "lowest_port": "min(port)",
        "highest_port": "max(port)",
    }
    return SkewAwareLookup(
        _compute_cutoffs(counts, budgets),
        ["port"],
        "recorded",
        due="sum(total_items)",
        **bounds,
    )


def _filter_to_cutoffs(
    rows: DataFrame, cutoffs: SkewAwareLookup, how: str = "left"
) -> DataFrame:
    """Keep rows whose batch is at or before their port's cutoff. An inner join also drops ports without a cutoff."""
    joined = cutoffs.attach(rows, ["port"], how, last_batch_no="last_batch_no")
    return joined.filter("last_batch_no IS NULL OR batch_no <= last_batch_no").select(
        *rows.columns
    )


def _log_saved_batches(counts: DataFrame) -> None:
    if logger.isEnabledFor(logging.INFO):
        for row in counts.select(*BATCH_KEYS, "batch_size").toLocalIterator():
            logger.info("port %d, batch %d: %d lines saved", *row)
