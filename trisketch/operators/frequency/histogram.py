"""Exact frequency statistics. Rows with a null item count only toward the total stream length."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.functions.numeric import exact_square, normalized_moment, total
from trisketch.operators.combine import union_by_name


@dataclass(frozen=True)
class ItemRange:
    """An inclusive range of items from ``lo`` to ``hi``."""

    lo: int
    hi: int

    def __post_init__(self) -> None:
        if self.lo > self.hi:
            raise ValueError(f"the range [{self.lo}, {self.hi}] is reversed")

    def holds_item(self) -> Column:
        return F.col("item").between(self.lo, self.hi)


def filter_range(items: DataFrame, item_range: ItemRange) -> DataFrame:
    """Filter a table or stream to the rows whose item is in the range."""
    return items.filter(item_range.holds_item())


def item_counts(
    items: DataFrame, item_range: ItemRange, keys: Sequence[str] = ()
) -> DataFrame:
    """Count all rows (``total_items``) and in-range rows (``range_items``) per key of a table or stream."""
    return items.groupBy(*keys).agg(
        F.count("*").alias("total_items"),
        F.count_if(item_range.holds_item()).alias("range_items"),
    )


def item_frequencies(items: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the histogram ``keys, item, freq`` of a table or stream."""
    return (
        items.filter(F.isnotnull("item"))
        .groupBy(*keys, "item")
        .agg(F.count("*").alias("freq"))
    )


def merge_frequencies(*freqs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge histograms by summing ``freq`` over all rows with the same ``keys`` and item."""
    return union_by_name(freqs).groupBy(*keys, "item").agg(F.sum("freq").alias("freq"))


def second_moment(freqs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``occurrences, distinct_items, f2, f2_norm`` per histogram. ``f2`` is the sum of squared frequencies."""
    return (
        freqs.groupBy(*keys)
        .agg(
            total("freq").alias("occurrences"),
            F.count("*").alias("distinct_items"),
            total(exact_square("freq")).alias("f2"),
        )
        .withColumn("f2_norm", normalized_moment("f2", "occurrences"))
    )
