"""Streaming statistics over ``stream_items``. Each query processes all available data and returns its result table."""

from pyspark.sql import DataFrame, SparkSession

from trisketch.operators.frequency.sketch import SketchSpec
from trisketch.operators.frequency.windows import SkewRule
from trisketch.plans.standard import ITEM_RANGE, SEED, SKETCH
from trisketch.sources.tables import stream_table
from trisketch.streaming import hourly, running, summaries
from trisketch.workspace import resolve_output_folder

# At this width, each sketch row estimates the second moment with a standard error of at most 1.6%.
_MOMENT_SKETCH = SketchSpec.for_wide_ids(depth=5, width=8192, seed=SEED)


def running_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute running counts of all items and of in-range items per feed."""
    return running.running_counts(
        _read_item_stream(spark, data_dir),
        ITEM_RANGE,
        resolve_output_folder(spark, output_dir),
        ["feed"],
    )


def running_frequencies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute exact cumulative item frequencies per feed."""
    return running.running_frequencies(
        _read_item_stream(spark, data_dir),
        resolve_output_folder(spark, output_dir),
        ["feed"],
    )


def running_sketch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a cumulative count sketch per feed. State size is bounded regardless of the number of items."""
    sketch = running.running_sketch(
        _read_item_stream(spark, data_dir),
        SKETCH,
        resolve_output_folder(spark, output_dir),
        ["feed"],
    )
    return sketch.cells.drop("occurrences")


def stream_deduplicated_frequencies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute item frequencies deduplicated by message ID, along with the raw delivery counts."""
    return running.deduplicated_frequencies(
        _read_item_stream(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the items that make up at least 0.5% of the stream, using 2,000 counters."""
    return summaries.stream_heavy_hitters(
        _read_item_stream(spark, data_dir),
        0.005,
        0.0005,
        resolve_output_folder(spark, output_dir),
    )


def approx_stream_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each feed's distinct count and second moment using only fixed-size sketches."""
    output_path = resolve_output_folder(spark, output_dir)
    return summaries.stream_sketched_moments(
        _read_item_stream(spark, data_dir), _MOMENT_SKETCH, output_path, ["feed"]
    )


def stream_hourly_moments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the exact and estimated second moment per feed and hour, excluding rows over ten minutes late."""
    items = _read_item_stream(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    return hourly.follow_hourly_moments(
        items, SKETCH, grace_minutes=10, path=output_path, keys=["feed"]
    ).read("report")


def stream_sliding_top_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the five most frequent items in each six-hour sliding window, across all feeds."""
    items = _read_item_stream(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    return hourly.follow_sliding_top_items(
        items, window_hours=6, k=5, path=output_path
    ).read("report")


def stream_skew_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag hours in which a feed's skew exceeds eight times its trailing 24-hour baseline, a sign of flooding."""
    items = _read_item_stream(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    rule = SkewRule(baseline_hours=24, factor=8, min_occurrences=20)
    return hourly.follow_skew_alerts(items, rule, output_path, ["feed"]).read("report")


def _read_item_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "stream_items")
