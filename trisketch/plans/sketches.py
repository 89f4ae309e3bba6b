"""Queries that build, save, merge, probe and evaluate sketches of the messages in ``stream_items``."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.clock import hour_number
from trisketch.operators.frequency import comparisons, ranges, reports, sketch, tuning
from trisketch.operators.frequency.histogram import item_frequencies
from trisketch.operators.frequency.sketch import CELL_COLUMNS, CountSketch, SketchSpec
from trisketch.plans.standard import ITEM_RANGE, NARROW_SKETCH, SEED, SKETCH, TOP_ITEMS
from trisketch.sources.sketches import load_sketch, save_sketch
from trisketch.sources.table_store import save_table
from trisketch.sources.tables import read_table
from trisketch.workspace import materialize, resolve_output_folder

# The error exceeds 0.02 * sqrt(F2) with probability at most 1/26 for one row, and about 1e-6 for the median of nine.
_WIDE_ID_SKETCH = SketchSpec.for_wide_ids(depth=9, width=2**16, seed=SEED)


def sketch_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's cell, sign and counter ``delta`` for every sketch row."""
    updates = sketch.sketch_updates(
        item_frequencies(_read_items(spark, data_dir)), SKETCH
    )
    return updates.selectExpr("item", *CELL_COLUMNS, "sign", "sign * freq AS delta")


def build_sketch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the count sketch of all items, save it with its parameters and occurrence count, and return its cells."""
    saved_sketch = _save_and_reload_sketch(
        sketch.build_sketch(_read_items(spark, data_dir), SKETCH),
        resolve_output_folder(spark, output_dir),
    )
    return saved_sketch.cells.select(*CELL_COLUMNS, "counter")


def estimate_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimated and exact frequency of every observed item."""
    freqs, count_sketch = _build_histogram_and_sketch(spark, data_dir)
    return sketch.estimate_frequencies(count_sketch, freqs)


def probe_frequencies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the frequencies of ``item_probes`` from a saved sketch, without rereading the raw items."""
    return _estimate_probe_frequencies(spark, data_dir, SKETCH, output_dir)


def approx_wide_id_frequencies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate ``item_probes`` to within 0.02 * sqrt(F2) for any 64-bit item. A small hash prime cannot ensure this."""
    return _estimate_probe_frequencies(spark, data_dir, _WIDE_ID_SKETCH, output_dir)


def approx_range_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate item counts for ``item_ranges`` from a small quantile summary saved before the ranges are read."""
    summary = save_table(
        ranges.quantile_summary(_read_items(spark, data_dir)),
        resolve_output_folder(spark, output_dir),
        "summary",
    )
    return ranges.estimate_range_counts(
        summary, read_table(spark, data_dir, "item_ranges")
    )


def estimate_second_moment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the second moment (F2), including the per-row estimates to show their spread."""
    return sketch.second_moment_by_row(
        sketch.build_sketch(_read_items(spark, data_dir), SKETCH)
    )


def top_k_estimates(
    spark: SparkSession, data_dir: str, k: int = TOP_ITEMS
) -> DataFrame:
    """Return the top-k items with their exact frequency, estimated frequency and relative error."""
    return reports.top_k_estimates(*_build_histogram_and_sketch(spark, data_dir), k)


def frequency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full report of exact and estimated frequency statistics for all in-range items."""
    return reports.summarize_items(
        _read_items(spark, data_dir), ITEM_RANGE, SKETCH, TOP_ITEMS
    )


def frequency_summary_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full frequency report for each source, using one narrow sketch per source."""
    items_with_source = _read_items(spark, data_dir).dropna(subset="source_id")
    return reports.summarize_items(
        items_with_source, ITEM_RANGE, NARROW_SKETCH, TOP_ITEMS, ["source_id"]
    )


def sketch_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save one sketch per feed, merge them into a sketch of all traffic, and save the result."""
    output_path = resolve_output_folder(spark, output_dir)
    feed_sketches = _save_and_reload_sketch(
        sketch.build_sketch(_read_items(spark, data_dir), SKETCH, ["feed"]),
        f"{output_path}/by_feed",
    )
    return _save_and_reload_sketch(
        sketch.merge_sketches(feed_sketches), f"{output_path}/merged"
    ).cells.select(*CELL_COLUMNS, "counter", "sketches")


def sketch_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each feed's second moment per hour, day and week by rolling up its saved hourly sketches."""
    items_with_hour = (
        _read_items(spark, data_dir)
        .dropna(subset="emitted_at")
        .withColumn("hour", hour_number("emitted_at"))
    )
    hourly_sketches = _save_and_reload_sketch(
        sketch.build_sketch(items_with_hour, SKETCH, ["feed", "hour"]),
        resolve_output_folder(spark, output_dir),
    )
    return comparisons.roll_up_moments(hourly_sketches)


def feed_join_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap of each pair of feeds as the exact and estimated size of their join on ``item``."""
    return comparisons.join_sizes(
        item_frequencies(_read_items(spark, data_dir), ["feed"]), SKETCH, "feed"
    )


def daily_heavy_changers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items with the largest day-over-day frequency change, with the exact and estimated change."""
    items_with_date = (
        _read_items(spark, data_dir)
        .dropna(subset="emitted_at")
        .withColumn("item_date", F.to_date("emitted_at"))
    )
    return comparisons.heavy_changers(
        item_frequencies(items_with_date, ["item_date"]), SKETCH, TOP_ITEMS
    )


def sketch_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top-k error and second moment estimate across depths 1 to 5 and widths 64 to 4096."""
    return tuning.sketch_size_sweep(
        item_frequencies(_read_items(spark, data_dir)),
        SKETCH,
        [64, 512, 4096],
        TOP_ITEMS,
    )


def sketch_width_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate widths from 16 upward, stopping once the mean relative error of the top 20 items is at most 3%."""
    freqs = item_frequencies(_read_items(spark, data_dir))
    return tuning.tune_sketch_width(
        freqs, replace(SKETCH, width=16), max_width=8192, k=20, target_error=0.03
    )


def sketch_error_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sketch error by exact frequency band, to show the frequency above which estimates are reliable."""
    return tuning.sketch_error_by_frequency(
        *_build_histogram_and_sketch(spark, data_dir)
    )


def hash_alias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the top 100 items, report the items that collide with it in every sketch with hash prime 8191."""
    return tuning.hash_alias_audit(
        item_frequencies(_read_items(spark, data_dir)), k=100
    )


def _read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stream_items")


def _build_histogram_and_sketch(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, CountSketch]:
    freqs = materialize(item_frequencies(_read_items(spark, data_dir)))
    return freqs, sketch.sketch_frequencies(freqs, SKETCH)


def _save_and_reload_sketch(count_sketch: CountSketch, path: str) -> CountSketch:
    save_sketch(count_sketch, path)
    return load_sketch(count_sketch.cells.sparkSession, path)


def _estimate_probe_frequencies(
    spark: SparkSession, data_dir: str, spec: SketchSpec, output_dir: str | None
) -> DataFrame:
    saved_sketch = _save_and_reload_sketch(
        sketch.build_sketch(_read_items(spark, data_dir), spec),
        resolve_output_folder(spark, output_dir),
    )
    return sketch.estimate_frequencies(
        saved_sketch, read_table(spark, data_dir, "item_probes")
    )
