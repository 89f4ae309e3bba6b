"""Cumulative exact and sketch-based metrics of line streams after each batch.

All metrics derive from a port's frequency profile: the number of ``items`` per ``freq`` and residue, the item modulo
the hash prime, which is all that a sketch with a small prime can distinguish. Tied items therefore take at most one
row per residue. The profile is persisted between micro-batches and updated only for items in pending batches, those
whose metrics must be computed or recomputed. Each count is valid for a span of batches, so only the sketch and the
top of the profile are exploded per batch. With a large prime, items are not reduced to residues and the profile is
as large as the histogram.

Per-port and per-item totals are also persisted. The state before the pending batches is derived by subtracting those
batches from the totals, so files in earlier partitions are never listed or read, regardless of the stream's age.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trisketch.functions.numeric import normalized_moment, sums
from trisketch.operators.combine import full_outer_join_all, union_by_name
from trisketch.operators.frequency.histogram import merge_frequencies
from trisketch.operators.frequency.reports import with_estimates
from trisketch.operators.frequency.sketch import (
    CELL_COLUMNS,
    CountSketch,
    SketchSpec,
    estimate_second_moment,
    sketch_frequencies,
)
from trisketch.operators.skew import SkewAwareLookup
from trisketch.sources.running_tables import MergeOnReadTable
from trisketch.sources.table_store import Transaction, TableLayout, Partition, Snapshot
from trisketch.streaming.lines import BATCH_KEYS, BatchRangePartitioning
from trisketch.workspace import materialize, store

_STEP = ("port", "step")
_BY_PORT = TableLayout({"port": "port"})
_ITEM_TOTALS = MergeOnReadTable(
    "item_totals", lambda freqs: merge_frequencies(freqs, keys=["port"]), _BY_PORT
)


def compute_batch_progress(
    tables: Transaction,
    appended: Mapping[str, DataFrame],
    spec: SketchSpec,
    k: int,
    stretches: BatchRangePartitioning,
) -> DataFrame:
    """Compute each port's metrics from the earliest batch just ``appended`` to the ``LineStats`` tables onward.

    ``port, batch_no, batch_size`` describe a batch. ``total_items, range_items, distinct_items, f2_norm, f2_est_norm``
    and the ``avg_rel_error`` of the top ``k`` items (including ties) are cumulative per port. The ratios are
    null until an in-range item has occurred.

    Also updates the ``profile``, ``port_totals`` and ``item_totals`` tables. If they do not exist yet, all batches
    recorded so far are processed.
    """
    has_state = tables.has_table(_ITEM_TOTALS.name)
    counts, new_freqs = (
        appended[name] if has_state else tables.read(name)
        for name in ("counts", "histogram")
    )
    pending_partitions = stretches.onward_from(counts, tables.pieces("counts"))
    ports = {(port,) for port, _ in pending_partitions} if has_state else set()
    pending_batches = _index_pending_batches(
        tables.read("counts", only=pending_partitions),
        counts,
        _update_port_totals(tables, counts),
    )
    batches = SkewAwareLookup(pending_batches, BATCH_KEYS, "batch_size")
    profile = _advance_profiles(
        tables,
        _compute_frequency_deltas(
            _histories(tables, batches, pending_partitions, ports), new_freqs, spec
        ),
        batches,
        ports,
    )
    _ITEM_TOTALS.add(tables, _ITEM_TOTALS.combine(new_freqs))
    exact = SkewAwareLookup(_compute_exact_metrics(profile, k), _STEP, "distinct_items")
    sketch = _build_step_sketches(profile, spec)
    errors_by_step = with_estimates(_top_of(profile, exact), sketch).groupBy(*_STEP)
    metric_dfs = [
        batches.rows.select(
            *_STEP, "batch_no", "batch_size", "total_items", "range_items"
        ),
        exact.rows,
        estimate_second_moment(sketch),
        errors_by_step.agg(
            F.expr("sum(items * rel_error) / sum(items) AS avg_rel_error")
        ),
    ]
    counts = [*BATCH_KEYS, "batch_size", "total_items", "range_items", "distinct_items"]
    return (
        full_outer_join_all(metric_dfs, _STEP)
        .fillna(0, ["distinct_items"])
        .select(
            *counts,
            normalized_moment("f2", "range_items").alias("f2_norm"),
            "f2_est_norm",
            "avg_rel_error",
        )
    )


def _update_port_totals(tables: Transaction, counts: DataFrame) -> DataFrame:
    """Add the new ``counts`` to each port's total ``lines`` and in-range ``occurrences``, and return the totals."""
    increments = counts.selectExpr(
        "port", "batch_size AS lines", "range_items AS occurrences"
    )
    totals = (
        tables.with_saved("port_totals", increments)
        .groupBy("port")
        .agg(*sums("lines", "occurrences"))
    )
    return tables.replace("port_totals", totals)


def _index_pending_batches(
    counts: DataFrame, new_counts: DataFrame, totals: DataFrame
) -> DataFrame:
    """Number each port's pending batches as ``step`` 1 to ``steps`` and add the port's cumulative counts."""
    port_window = Window.partitionBy("port")
    running_window = port_window.orderBy("batch_no")

    def running_total(total_col: str, value_col: str) -> Column:
        return (
            F.col(total_col)
            - F.sum(value_col).over(port_window)
            + F.sum(value_col).over(running_window)
        )

    return (
        counts.join(
            new_counts.groupBy("port").agg(F.min("batch_no").alias("first_due")), "port"
        )
        .filter("batch_no >= first_due")
        .groupBy(*BATCH_KEYS)
        .agg(*sums("batch_size", "range_items"))
        .join(totals, "port")
        .select(
            *BATCH_KEYS,
            "batch_size",
            running_total("lines", "batch_size").alias("total_items"),
            running_total("occurrences", "range_items").alias("range_items"),
            F.count("*").over(running_window).alias("step"),
            F.count("*").over(port_window).alias("steps"),
        )
    )


def _histories(
    tables: Snapshot,
    batches: SkewAwareLookup,
    pending_partitions: Collection[Partition],
    ports: Collection[Partition],
) -> DataFrame:
    """Return each item's ``freq`` per pending batch, along with its previously persisted total as ``carried``."""
    pending_freqs = batches.attach(
        tables.read("histogram", only=pending_partitions),
        BATCH_KEYS,
        "inner",
        step="step",
    )
    if not ports:
        return pending_freqs
    affected_items = store(pending_freqs.select("port", "item").distinct())
    totals = tables.read(_ITEM_TOTALS.name, only=ports).join(
        affected_items.for_join(), ["port", "item"], "left_semi"
    )
    return union_by_name(
        [
            pending_freqs,
            totals.selectExpr("port", "item", "1L AS step", "freq AS carried"),
        ]
    )


def _compute_frequency_deltas(
    histories: DataFrame, new_freqs: DataFrame, spec: SketchSpec
) -> DataFrame:
    """Emit +1 at each item's new frequency and -1 at its previous one, from the prior step or the persisted profile."""
    item_window = Window.partitionBy("port", "item")
    counts = union_by_name(
        [
            histories,
            new_freqs.selectExpr(
                "port", "item", "1L AS step", "freq AS arrived", "0L AS carried"
            ),
        ]
    )
    baseline_freq = F.sum(F.expr("carried + arrived - freq")).over(item_window)
    return (
        counts.repartition("port", "item")
        .groupBy(*_STEP, "item")
        .agg(*sums("freq", "arrived", "carried"))
        .withColumn(
            "now", baseline_freq + F.sum("freq").over(item_window.orderBy("step"))
        )
        .selectExpr(
            *_STEP,
            f"pmod(item, {spec.small_prime}) AS item" if spec.small_prime else "item",
            "stack(2, now, 1, if(step = 1, carried, now - freq), -1) AS (freq, items)",
        )
        .filter("freq > 0")
    )


def _advance_profiles(
    tables: Transaction,
    deltas: DataFrame,
    batches: SkewAwareLookup,
    changed_ports: Collection[Partition],
) -> DataFrame:
    """Apply ``deltas`` and return the changed ports' profile spans, saving the last step for the next micro-batch."""
    if changed_ports:
        deltas = union_by_name(
            [
                deltas,
                tables.read("profile", only=changed_ports).withColumn("step", F.lit(1)),
            ]
        )
    ports = SkewAwareLookup(
        batches.rows.groupBy("port", "steps").agg(*sums("batch_size")),
        ["port"],
        "batch_size",
    )
    profile = materialize(
        _compute_cumulative_spans(
            ports.attach(deltas, ["port"], steps="steps"), ["item", "freq"], "items"
        )
    )
    latest_profile = profile.filter("last_step = steps AND items > 0").select(
        "port", "item", "freq", "items"
    )
    tables.replace(
        "profile",
        latest_profile,
        _BY_PORT,
        changed_ports if tables.has_table(_ITEM_TOTALS.name) else None,
    )
    return profile


def _compute_cumulative_spans(
    deltas: DataFrame, key: Sequence[str], *value_cols: str
) -> DataFrame:
    """Compute running sums per key, valid from ``step`` through ``last_step``. ``gain`` is the first column's delta."""
    running_window = Window.partitionBy(*key, "port").orderBy("step")
    return (
        deltas.groupBy(*key, *_STEP, "steps")
        .agg(*sums(*value_cols))
        .withColumn("gain", F.col(value_cols[0]))
        .withColumns(
            {column: F.sum(column).over(running_window) for column in value_cols}
        )
        .withColumn(
            "last_step", F.coalesce(F.lead("step").over(running_window) - 1, "steps")
        )
    )


def _explode_spans(spans: DataFrame) -> DataFrame:
    return spans.withColumn("step", F.explode(F.sequence("step", "last_step")))


def _build_step_sketches(profile: DataFrame, spec: SketchSpec) -> CountSketch:
    """Build one sketch per step. Sketches are linear, so each is a running sum of the sketched profile deltas."""
    cell_deltas = sketch_frequencies(
        profile.withColumn("freq", F.expr("freq * gain")), spec, [*_STEP, "steps"]
    ).cells
    return CountSketch(
        _explode_spans(
            materialize(
                _compute_cumulative_spans(
                    cell_deltas, CELL_COLUMNS, "counter", "occurrences"
                )
            )
        ),
        spec,
        _STEP,
    )


def _compute_exact_metrics(profile: DataFrame, k: int) -> DataFrame:
    """Compute ``distinct_items``, ``f2`` and ``cutoff`` (the lowest frequency among the top ``k`` items) per step.

    These need only the number of items per frequency, and N occurrences have at most sqrt(2N) distinct frequencies.
    """
    higher_freq_count = F.sum("items").over(
        Window.partitionBy(*_STEP).orderBy(F.desc("freq"))
    ) - F.col("items")
    return (
        _explode_spans(
            _compute_cumulative_spans(
                profile.withColumn("items", F.col("gain")), ["freq"], "items"
            ).filter("items > 0")
        )
        .withColumn("is_top", higher_freq_count < k)
        .groupBy(*_STEP)
        .agg(
            F.expr("sum(items) AS distinct_items"),
            F.expr("sum(items * pow(freq, 2)) AS f2"),
            F.expr("min(freq) FILTER (WHERE is_top) AS cutoff"),
        )
    )


def _top_of(profile: DataFrame, exact: SkewAwareLookup) -> DataFrame:
    """Return the profile rows at or above each step's top-k cutoff.

    The cutoff never decreases once there are k items, so spans that start below it are dropped before exploding.
    """

    def filter_by_cutoff(df: DataFrame) -> DataFrame:
        return (
            exact.attach(df, _STEP, cutoff="cutoff")
            .filter("freq >= cutoff")
            .drop("cutoff")
        )

    top_df = filter_by_cutoff(
        _explode_spans(filter_by_cutoff(profile.filter("items > 0")))
    )
    return top_df.select(*_STEP, "item", "freq", "items")
