"""Reports that compare sketch estimates with exact values, grouped by the sketch's keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.operators.combine import full_outer_join_all
from trisketch.operators.frequency.histogram import (
    ItemRange,
    filter_range,
    item_counts,
    item_frequencies,
    second_moment,
)
from trisketch.operators.frequency.sketch import (
    CountSketch,
    SketchSpec,
    estimate_frequencies,
    estimate_second_moment,
    sketch_frequencies,
)
from trisketch.operators.ranking import top_k_with_ties
from trisketch.workspace import materialize


def top_k_estimates(freqs: DataFrame, sketch: CountSketch, k: int) -> DataFrame:
    """Return ``keys, item, freq_rank, freq, est_freq, rel_error`` for the ``k`` most frequent items, including ties."""
    top_items = top_k_with_ties(freqs, k, sketch.keys).select(
        *sketch.keys, "item", "freq_rank", "freq"
    )
    return with_estimates(top_items, sketch)


def with_estimates(freqs: DataFrame, sketch: CountSketch) -> DataFrame:
    """Add the sketch's ``est_freq`` and its ``rel_error`` to rows of a histogram."""
    return estimate_frequencies(sketch, freqs).withColumn(
        "rel_error", F.expr("abs(freq - est_freq) / freq")
    )


def top_k_error(estimates: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate the output of ``top_k_estimates`` into ``keys, top_items, avg_rel_error``."""
    return estimates.groupBy(*keys).agg(
        F.count("*").alias("top_items"), F.avg("rel_error").alias("avg_rel_error")
    )


def moment_summary(
    totals: DataFrame, freqs: DataFrame, sketch: CountSketch, *extra_metrics: DataFrame
) -> DataFrame:
    """Join ``totals`` with ``distinct_items, f2, f2_norm, f2_est, f2_est_norm`` and ``extra_metrics``, in that order.

    Keys with no occurrences get zero for the counts and moments, and null for the ratios.
    """
    moments = (second_moment(freqs, sketch.keys), estimate_second_moment(sketch))
    metric_dfs = [
        totals,
        *(moment.drop("occurrences") for moment in moments),
        *extra_metrics,
    ]
    return full_outer_join_all(metric_dfs, sketch.keys).fillna(
        0, ["distinct_items", "f2", "f2_est"]
    )


def frequency_summary(
    totals: DataFrame, freqs: DataFrame, sketch: CountSketch, k: int
) -> DataFrame:
    """Join ``totals`` with ``distinct_items, f2_norm, f2_est_norm`` and the top ``k`` items' ``avg_rel_error``."""
    error_metrics = top_k_error(top_k_estimates(freqs, sketch, k), sketch.keys)
    return moment_summary(totals, freqs, sketch, error_metrics).drop(
        "f2", "f2_est", "top_items"
    )


def summarize_items(
    items: DataFrame,
    item_range: ItemRange,
    spec: SketchSpec,
    k: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``frequency_summary`` of a table's in-range items, grouped by ``keys``, which must be non-null."""
    freqs = materialize(item_frequencies(filter_range(items, item_range), keys))
    return frequency_summary(
        item_counts(items, item_range, keys),
        freqs,
        sketch_frequencies(freqs, spec, keys),
        k,
    )
