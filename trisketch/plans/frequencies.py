"""Exact frequency statistics of the messages in ``stream_items``."""

from pyspark.sql import DataFrame, SparkSession

from trisketch.operators import ranking
from trisketch.operators.combine import full_outer_join_all
from trisketch.operators.frequency import histogram
from trisketch.operators.frequency.heavy_ranges import heavy_ranges
from trisketch.operators.frequency.ranges import range_statistics
from trisketch.plans.standard import ITEM_RANGE
from trisketch.sources.tables import read_table
from trisketch.workspace import materialize


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages whose item is within ``ITEM_RANGE``, the range covered by the stream reports."""
    return histogram.filter_range(
        read_table(spark, data_dir, "stream_items"), ITEM_RANGE
    ).select("message_id", "item")


def item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact frequency of each item."""
    return histogram.item_frequencies(read_table(spark, data_dir, "stream_items"))


def second_moment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total item count and the count, distinct count and exact second moment of in-range items."""
    items = read_table(spark, data_dir, "stream_items")
    moment = histogram.second_moment(
        histogram.item_frequencies(histogram.filter_range(items, ITEM_RANGE))
    )
    totals = histogram.item_counts(items, ITEM_RANGE).select("total_items")
    return full_outer_join_all(
        [totals, moment.withColumnRenamed("occurrences", "range_items")]
    )


def top_k_with_ties(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the ``k`` most frequent items, including ties at the cutoff."""
    return ranking.top_k_with_ties(item_frequencies(spark, data_dir), k).select(
        "item", "freq_rank", "freq"
    )


def top_items_by_source(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return each source's top ``k`` items and their share of its traffic, to detect sensors stuck on one value."""
    items = read_table(spark, data_dir, "stream_items").dropna(subset="source_id")
    top_items = ranking.top_k_with_ties(
        materialize(histogram.item_frequencies(items, ["source_id"])), k, ["source_id"]
    )
    return top_items.select("source_id", "item", "freq_rank", "freq", "freq_share")


def range_frequency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, distinct count and second moment for each range in ``item_ranges``."""
    return range_statistics(
        item_frequencies(spark, data_dir), read_table(spark, data_dir, "item_ranges")
    )


def heavy_item_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hierarchical heavy hitters: item ranges with at least 1% of traffic, excluding their heavy subranges."""
    return heavy_ranges(read_table(spark, data_dir, "stream_items"), one_in=100)
