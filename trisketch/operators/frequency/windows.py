"""Event-time statistics over hourly histograms ``keys, hour, item, freq``, where ``hour`` is an ``hour_number``.

An item may have multiple rows for the same hour, for example when histograms are written per batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trisketch.functions.clock import hour_start, explode_hour_offsets
from trisketch.functions.numeric import (
    exact_square,
    normalized_moment,
    product_sort_key,
    sums,
    total,
)
from trisketch.operators.frequency.histogram import merge_frequencies
from trisketch.operators.frequency.reports import moment_summary
from trisketch.operators.frequency.sketch import SketchSpec, sketch_frequencies
from trisketch.operators.ranking import top_k_with_ties
from trisketch.session import estimate_num_tasks
from trisketch.validation import require_positive
from trisketch.workspace import materialize


@dataclass(frozen=True)
class SkewRule:
    """Flags an hour as skewed when its normalized second moment exceeds ``factor`` times the baseline's.

    The baseline pools the preceding ``baseline_hours``. Both it and the hour need at least ``min_occurrences``.
    """

    baseline_hours: int = 24
    factor: int = 8
    min_occurrences: int = 20

    def __post_init__(self) -> None:
        require_positive(
            baseline_hours=self.baseline_hours,
            factor=self.factor,
            min_occurrences=self.min_occurrences,
        )


def hourly_moments(
    freqs: DataFrame, spec: SketchSpec, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``keys, hour_start, occurrences, late_items, distinct_items, f2_norm, f2_est_norm`` for each hour.

    The input must have a boolean ``late`` column. Late rows count only toward ``late_items``.
    """
    group_keys = [*keys, "hour"]
    totals = freqs.groupBy(*group_keys).agg(
        total(F.expr("if(late, 0, freq)")).alias("occurrences"),
        total(F.expr("if(late, freq, 0)")).alias("late_items"),
    )
    on_time = freqs.filter("NOT late")
    summary = moment_summary(
        totals,
        merge_frequencies(on_time, keys=group_keys),
        sketch_frequencies(on_time, spec, group_keys),
    )
    return (
        summary.withColumn("hour", hour_start("hour"))
        .withColumnRenamed("hour", "hour_start")
        .drop("f2", "f2_est")
    )


def sliding_top_items(freqs: DataFrame, window_hours: int, k: int) -> DataFrame:
    """Return ``window_start, item, freq_rank, freq`` for the top ``k`` items per window, sliding by one hour."""
    # Repartition by item first so that rows are exploded into their windows after the shuffle, not before.
    windowed = _repartition_by_item(freqs, window_hours).withColumn(
        "window", explode_hour_offsets("hour", range(1 - window_hours, 1))
    )
    top_items = top_k_with_ties(
        materialize(merge_frequencies(windowed, keys=["window"])), k, ["window"]
    )
    return top_items.select(
        hour_start("window").alias("window_start"), "item", "freq_rank", "freq"
    )


def skew_alerts(
    freqs: DataFrame, rule: SkewRule, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``keys, hour_start, occurrences, f2_norm, baseline_norm, top_item`` for the hours flagged by ``rule``."""
    exceeds_threshold = product_sort_key(
        F.col("f2"), exact_square("baseline_occurrences")
    ) > product_sort_key(
        F.col("baseline_f2") * rule.factor, exact_square("occurrences")
    )
    return (
        _moments_with_baseline(freqs, rule.baseline_hours, keys)
        .filter(
            (F.least("occurrences", "baseline_occurrences") >= rule.min_occurrences)
            & exceeds_threshold
        )
        .select(
            *keys,
            hour_start("hour").alias("hour_start"),
            "occurrences",
            normalized_moment("f2", "occurrences").alias("f2_norm"),
            normalized_moment("baseline_f2", "baseline_occurrences").alias(
                "baseline_norm"
            ),
            "top_item",
        )
    )


def _repartition_by_item(
    freqs: DataFrame, fanout: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Repartition by ``keys`` and item, sizing the partitions for each row to expand into ``fanout`` rows."""
    return freqs.repartition(
        estimate_num_tasks(freqs.sparkSession, fanout * freqs.count()), *keys, "item"
    )


def _moments_with_baseline(
    freqs: DataFrame, baseline_hours: int, keys: Sequence[str]
) -> DataFrame:
    """Compute the occurrence count and second moment of each hour and its baseline, plus the hour's top item.

    An hour's count enters the baseline one hour later and expires ``baseline_hours`` after that. Tracking these
    two deltas per item updates the baseline moment incrementally, so cost does not grow with the baseline length.
    """
    current_event = "hour, freq, 0L"
    entry_event = "hour + 1, 0L, freq"
    expiry_event = f"hour + {baseline_hours + 1}, 0L, -freq"
    per_item = (
        _repartition_by_item(freqs, 3, keys)
        .selectExpr(
            *keys,
            "item",
            f"stack(3, {current_event}, {entry_event}, {expiry_event}) AS (hour, freq, shift)",
        )
        .groupBy(*keys, "item", "hour")
        .agg(*sums("freq", "shift"))
        .withColumn(
            "pooled",
            F.sum("shift").over(Window.partitionBy(*keys, "item").orderBy("hour")),
        )
    )
    # Most items share a few small counts, so group by count to compute the expensive exact squares once per group.
    count_groups = per_item.groupBy(*keys, "hour", "freq", "shift", "pooled").agg(
        F.count("*").alias("items"), F.min("item").alias("item")
    )
    num_items = F.col("items")
    per_hour = (
        count_groups.selectExpr("*", "pooled - shift AS pooled_before")
        .groupBy(*keys, "hour")
        .agg(
            F.expr("sum(items * freq) AS occurrences"),
            F.sum(num_items * exact_square("freq")).alias("f2"),
            F.expr("min(struct(-freq, item)).item AS top_item"),
            F.expr("sum(items * shift) AS baseline_occurrences"),
            F.sum(
                num_items * (exact_square("pooled") - exact_square("pooled_before"))
            ).alias("baseline_f2"),
        )
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("hour")
    return per_hour.withColumns(
        {
            name: F.sum(name).over(cumulative_window)
            for name in ("baseline_occurrences", "baseline_f2")
        }
    )
