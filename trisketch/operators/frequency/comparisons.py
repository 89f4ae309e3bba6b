"""Operators that rely on sketch linearity: time rollups, change detection and join size estimation."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.clock import HOURS_PER_GRAIN, truncate_hour_number, hour_start
from trisketch.functions.numeric import exact_product, sums, total
from trisketch.operators.combine import full_outer_join_all, union_by_name
from trisketch.operators.frequency.sketch import (
    CELL_COLUMNS,
    CountSketch,
    SketchSpec,
    estimate_frequencies,
    estimate_second_moment,
    merge_sketches,
    sketch_frequencies,
)
from trisketch.operators.ranking import top_k_with_ties
from trisketch.workspace import materialize, store


def roll_up_moments(hourly_sketch: CountSketch) -> DataFrame:
    """Estimate the second moment per ``grain`` (hour, day, week) and ``period_start`` from sketches keyed by ``hour``."""
    keys = [key for key in hourly_sketch.keys if key != "hour"]
    sketch, reports = hourly_sketch, []
    for grain in HOURS_PER_GRAIN:
        if grain != "hour":
            rekeyed_sketch = replace(
                sketch,
                cells=sketch.cells.withColumn(
                    "hour", truncate_hour_number(grain, "hour")
                ),
            )
            sketch = merge_sketches(rekeyed_sketch, keys=hourly_sketch.keys)
        reports.append(estimate_second_moment(sketch).withColumn("grain", F.lit(grain)))
    period_columns = ["grain", hour_start("hour").alias("period_start")]
    return union_by_name(reports).select(
        *keys, *period_columns, "occurrences", "f2_est", "f2_est_norm"
    )


def heavy_changers(daily_freqs: DataFrame, spec: SketchSpec, k: int) -> DataFrame:
    """Return ``item_date, item, change_rank, freq_change, est_change`` for the ``k`` largest day-over-day changes.

    Takes histograms keyed by ``item_date``. A day is reported only if both it and the previous day have occurrences.
    By linearity, subtracting two daily sketches equals sketching the frequency deltas, so only the latter is built.
    """
    stack_expr = "stack(2, item_date, freq, 0L, item_date + 1, 0L, freq) AS (item_date, now, was)"
    stacked_counts = daily_freqs.selectExpr("item", stack_expr)
    paired_counts = materialize(
        stacked_counts.groupBy("item_date", "item").agg(*sums("now", "was"))
    )
    daily_totals = paired_counts.groupBy("item_date").agg(*sums("now", "was"))
    comparable_dates = store(
        daily_totals.filter("now > 0 AND was > 0").select("item_date")
    )
    deltas = paired_counts.filter("now != was").selectExpr(
        "item_date", "item", "now - was AS freq_change"
    )
    top_changes = (
        top_k_with_ties(
            deltas.withColumn("freq", F.abs("freq_change")), k, ["item_date"]
        )
        .join(comparable_dates.for_join(), "item_date", "left_semi")
        .selectExpr("item_date", "item", "freq_rank AS change_rank", "freq_change")
    )
    delta_sketch = sketch_frequencies(
        deltas.withColumnRenamed("freq_change", "freq"), spec, ["item_date"]
    )
    return estimate_frequencies(delta_sketch, top_changes).withColumnRenamed(
        "est_freq", "est_change"
    )


def join_sizes(freqs: DataFrame, spec: SketchSpec, key: str) -> DataFrame:
    """Return ``<key>_a, <key>_b, join_size, join_size_est`` for each pair of streams joined on ``item``.

    Takes histograms keyed by ``key``. Joining histograms instead of raw occurrences means an item matches at most
    one row per stream, regardless of its frequency.
    """
    pair_columns = [f"{key}_a", f"{key}_b"]

    def compute_inner_products(
        df: DataFrame, join_keys: list[str], value_column: str, *group_keys: str
    ) -> DataFrame:
        left, right = (
            df.select(*join_keys, key, value_column).toDF(
                *join_keys, name, f"value_{name}"
            )
            for name in pair_columns
        )
        matches = left.join(right, join_keys).filter(
            F.col(pair_columns[0]) < F.col(pair_columns[1])
        )
        return matches.groupBy(*pair_columns, *group_keys).agg(
            total(exact_product(*(f"value_{name}" for name in pair_columns))).alias(
                "size"
            )
        )

    freqs = materialize(freqs)
    cells = materialize(sketch_frequencies(freqs, spec, [key]).cells)
    # Pad with a zero counter in a sentinel bucket so two sketches join on every row, even if they share no real cell.
    padding = (
        cells.select(key, "sketch_row")
        .distinct()
        .withColumns({"bucket": F.lit(-1), "counter": F.lit(0)})
    )
    row_estimates = compute_inner_products(
        union_by_name([cells, padding]), list(CELL_COLUMNS), "counter", "sketch_row"
    )
    exact_sizes = compute_inner_products(freqs, ["item"], "freq").withColumnRenamed(
        "size", "join_size"
    )
    estimated_sizes = row_estimates.groupBy(*pair_columns).agg(
        F.median("size").alias("join_size_est")
    )
    return full_outer_join_all([exact_sizes, estimated_sizes], pair_columns).fillna(0)
