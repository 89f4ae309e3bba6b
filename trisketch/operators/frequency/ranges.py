"""Statistics for many item ranges (``range_id, lo, hi``) at once, without a range join.

Both bounds are inclusive. If a bound is null or ``lo > hi``, ``is_valid`` is false and the range's metrics are null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.functions.numeric import exact_square, normalized_moment
from trisketch.operators.combine import union_by_name
from trisketch.operators.ranking import running_totals

_IS_VALID_EXPR = "coalesce(lo <= hi, false) AS is_valid"
# The size parameter of the KLL quantile sketch: about 200 kB, with a rank error near 0.04%.
QUANTILE_SKETCH_SIZE = 8192
# Ranks are estimated from 2^10 - 1 evenly spaced quantiles, which adds at most 0.05% error at each range bound.
_SEARCH_STEPS = 10
_NUM_QUANTILES = 2**_SEARCH_STEPS - 1


def range_statistics(freqs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute exact statistics per range: ``range_id, is_valid, range_items, distinct_items, f2, f2_norm``.

    Range endpoints are sorted together with the items. Each metric is the running total just after the upper bound
    minus the running total just before the lower bound, so the cost is independent of the range width.
    """
    metrics = {
        "range_items": F.col("freq"),
        "distinct_items": F.lit(1),
        "f2": exact_square("freq"),
    }
    items = freqs.withColumns({"side": F.lit(0), **metrics}).drop("freq")
    endpoints = ranges.selectExpr(
        "range_id", _IS_VALID_EXPR, "stack(2, lo, -1, hi, 1) AS (item, side)"
    )
    prefix_sums = running_totals(
        union_by_name([items, endpoints]), ["item", "side", "range_id"], list(metrics)
    )
    return (
        prefix_sums.filter("side != 0")
        .groupBy("range_id", "is_valid")
        .agg(
            *(
                F.expr(
                    f"if(is_valid, sum(if(side > 0, {name}, -{name})), NULL) AS {name}"
                )
                for name in metrics
            )
        )
        .withColumn("f2_norm", normalized_moment("f2", "range_items"))
    )


def quantile_summary(items: DataFrame) -> DataFrame:
    """Build a compact single-row summary (``occurrences, quantiles``) for estimating the count in any range.

    ``quantiles`` is a mergeable KLL sketch (Karnin, Lang and Liberty, 2016) that preserves full 64-bit precision.
    """
    return items.agg(
        F.count("item").alias("occurrences"),
        F.kll_sketch_agg_bigint("item", QUANTILE_SKETCH_SIZE).alias("quantiles"),
    )


def estimate_range_counts(summary: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return ``range_id, is_valid, est_items``, with an error of at most about 0.2% of all occurrences."""
    probabilities = ", ".join(
        f"{(i + 0.5) / _NUM_QUANTILES}D" for i in range(_NUM_QUANTILES)
    )
    quantiles_expr = f"if(occurrences > 0, kll_sketch_get_quantile_bigint(quantiles, array({probabilities})), NULL)"
    quantiles_subquery = summary.selectExpr(
        f"struct(occurrences, {quantiles_expr} AS marks)"
    ).scalar()
    quantiles_in_range = _count_matching_quantiles("<= hi") - _count_matching_quantiles(
        "< lo"
    )
    return (
        ranges.withColumn("ruler", quantiles_subquery)
        .selectExpr("*", _IS_VALID_EXPR)
        .withColumn(
            "est_items",
            F.when(
                F.col("is_valid"),
                quantiles_in_range / _NUM_QUANTILES * F.col("ruler.occurrences"),
            ),
        )
        .select("range_id", "is_valid", "est_items")
    )


def _count_matching_quantiles(predicate: str) -> Column:
    """Count the sorted quantiles in ``ruler.marks`` that satisfy ``predicate``, using binary search."""
    strides = ", ".join(str(2**step) for step in reversed(range(_SEARCH_STEPS)))
    step_expr = f"(passed, stride) -> passed + if(ruler.marks[passed + stride - 1] {predicate}, stride, 0)"
    return F.expr(f"aggregate(array({strides}), 0, {step_expr})")
