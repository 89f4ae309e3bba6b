"""Sketch size tuning and estimation error diagnostics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trisketch.functions.hashing import DEFAULT_PRIME
from trisketch.functions.numeric import normalized_moment, floor_power_of_two
from trisketch.operators.combine import full_outer_join_all, with_global_aggregates
from trisketch.operators.frequency.histogram import second_moment
from trisketch.operators.frequency.sketch import (
    CELL_COLUMNS,
    CountSketch,
    SketchSpec,
    estimate_frequencies,
    merge_hash_aliases,
    row_moments,
    sketch_updates,
    aggregate_updates,
)
from trisketch.operators.ranking import top_k_with_ties
from trisketch.validation import require_positive
from trisketch.workspace import materialize

SIZE_COLUMNS = ("sketch_depth", "sketch_width")


def sketch_size_sweep(
    freqs: DataFrame, spec: SketchSpec, widths: Sequence[int], k: int
) -> DataFrame:
    """Return ``sketch_depth, sketch_width, avg_rel_error, f2_norm, f2_est_norm`` for each width and depth.

    Uses the hashes of ``spec`` and ignores its width. A shallower sketch is a prefix of the rows of a deeper
    one, so only the deepest is built.
    """
    require_positive(width=min(widths))
    freqs = materialize(freqs)
    cells = _cells_by_width(freqs, spec, widths)
    moments = (
        _explode_depths(row_moments(CountSketch(cells, spec, ("sketch_width",))), spec)
        .groupBy(*SIZE_COLUMNS)
        .agg(
            F.median("row_moment").alias("f2_est"),
            F.max("occurrences").alias("occurrences"),
        )
        .select(
            *SIZE_COLUMNS,
            normalized_moment("f2_est", "occurrences").alias("f2_est_norm")
        )
    )
    errors = _mean_relative_error(
        _explode_depths(_top_k_row_estimates(freqs, cells, spec, widths, k), spec),
        SIZE_COLUMNS,
    )
    size_grid = freqs.sparkSession.range(1, spec.depth + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("sketch_depth"),
        F.explode(F.lit(list(widths))).alias("sketch_width"),
        second_moment(freqs).select("f2_norm").scalar().alias("f2_norm"),
    )
    return full_outer_join_all([errors, size_grid, moments], SIZE_COLUMNS)


def tune_sketch_width(
    freqs: DataFrame, spec: SketchSpec, max_width: int, k: int, target_error: float
) -> DataFrame:
    """Double the width of ``spec``, up to ``max_width``, until the top ``k`` items' mean error meets the target.

    Returns ``sketch_width, avg_rel_error, target_met`` for each width up to the first that meets the target.
    Sketches are tiny relative to the input, so all widths are built in a single pass.
    """
    require_positive(doublings=max_width // spec.width)
    widths = [spec.width << n for n in range((max_width // spec.width).bit_length())]
    freqs = materialize(freqs)
    row_estimates = _top_k_row_estimates(
        freqs, _cells_by_width(freqs, spec, widths), spec, widths, k
    )
    trials = _mean_relative_error(row_estimates, ["sketch_width"]).withColumn(
        "target_met", F.col("avg_rel_error") <= target_error
    )
    min_passing_width = F.min(F.when(F.col("target_met"), F.col("sketch_width")))
    return (
        with_global_aggregates(trials, enough=min_passing_width)
        .filter("enough IS NULL OR sketch_width <= enough")
        .drop("enough")
    )


def sketch_error_by_frequency(freqs: DataFrame, sketch: CountSketch) -> DataFrame:
    """Summarize estimation error over all items by ``freq_band``, the frequency rounded down to a power of two."""
    abs_error = F.expr("abs(freq - est_freq)")
    return (
        estimate_frequencies(sketch, freqs)
        .groupBy(*sketch.keys, floor_power_of_two("freq").alias("freq_band"))
        .agg(
            F.count("*").alias("distinct_items"),
            F.avg(abs_error).alias("mean_abs_error"),
            F.max(abs_error).alias("max_abs_error"),
            F.avg(abs_error / F.col("freq")).alias("mean_rel_error"),
            F.count_if(F.col("est_freq") < 0).alias("negative_estimates"),
        )
    )


def hash_alias_audit(freqs: DataFrame, k: int, prime: int = DEFAULT_PRIME) -> DataFrame:
    """Return ``item, freq, alias_items, alias_freq, top_alias`` for the top ``k`` items.

    An item's aliases are the other items congruent to it modulo ``prime``. They share its cells and signs in
    every sketch that uses that prime, so increasing the depth or width cannot resolve these collisions.
    """
    freqs = materialize(freqs).withColumn("residue", F.pmod("item", F.lit(prime)))
    residue_totals = freqs.groupBy("residue").agg(
        F.count("*").alias("class_items"), F.sum("freq").alias("class_freq")
    )
    # Spark applies the top-2 window limit within each task, before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("residue").orderBy(F.desc("freq"), "item")
    )
    top_two_items = (
        freqs.withColumn("place", rank)
        .filter("place <= 2")
        .groupBy("residue")
        .agg(
            F.expr("max(if(place = 1, item, NULL)) AS first"),
            F.expr("max(if(place = 2, item, NULL)) AS second"),
        )
    )
    return (
        top_k_with_ties(freqs, k)
        .join(residue_totals.join(top_two_items, "residue"), "residue")
        .selectExpr(
            "item",
            "freq",
            "class_items - 1 AS alias_items",
            "class_freq - freq AS alias_freq",
            "if(item = first, second, first) AS top_alias",
        )
    )


def _updates_by_width(
    items: DataFrame, spec: SketchSpec, widths: Sequence[int]
) -> DataFrame:
    return (
        sketch_updates(items, spec)
        .withColumn("sketch_width", F.explode(F.lit(sorted(set(widths)))))
        .withColumn(
            "bucket", spec.bucket_hashes.bucket("item", "sketch_width", "sketch_row")
        )
    )


def _cells_by_width(
    freqs: DataFrame, spec: SketchSpec, widths: Sequence[int]
) -> DataFrame:
    return aggregate_updates(
        _updates_by_width(merge_hash_aliases(freqs, spec), spec, widths),
        ["sketch_width"],
    )


def _top_k_row_estimates(
    freqs: DataFrame, cells: DataFrame, spec: SketchSpec, widths: Sequence[int], k: int
) -> DataFrame:
    return _updates_by_width(top_k_with_ties(freqs, k), spec, widths).join(
        cells, ["sketch_width", *CELL_COLUMNS]
    )


def _explode_depths(rows: DataFrame, spec: SketchSpec) -> DataFrame:
    return rows.withColumn(
        "sketch_depth",
        F.explode(F.sequence(F.col("sketch_row") + 1, F.lit(spec.depth))),
    )


def _mean_relative_error(row_estimates: DataFrame, size: Sequence[str]) -> DataFrame:
    errors = row_estimates.groupBy(*size, "item", "freq").agg(
        F.expr("abs(freq - median(sign * counter)) / freq AS error")
    )
    return errors.groupBy(*size).agg(F.avg("error").alias("avg_rel_error"))
