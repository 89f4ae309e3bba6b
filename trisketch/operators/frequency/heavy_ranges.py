"""Exact hierarchical heavy hitters for a table of items (Cormode, Korn, Muthukrishnan and Srivastava, 2003).

A level-k range contains the items that differ only in their lowest k bits. A range can reach a given share of the
occurrences only if all its ancestors do, and each level has few such frequent ranges. They are therefore found
top-down, in four scans of sixteen levels each, without sorting the items or grouping the full table by item.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.validation import require_positive

_LEVELS = 64
_LEVELS_PER_SCAN = 16
_RANGE_COLUMNS = ("lo", "hi", "range_items", "own_items")


def heavy_ranges(items: DataFrame, one_in: int = 100) -> DataFrame:
    """Return ``lo, hi, range_items, own_items, own_share`` for ranges with an ``own_share`` of at least ``1 / one_in``.

    ``own_items`` is the discounted count: the occurrences in a range that are not in a narrower heavy range. Ranges
    may be nested, and at most ``one_in`` are returned. Null items are ignored.
    """
    require_positive(one_in=one_in)
    items = items.select("item").dropna()
    occurrences = items.count()
    min_count = -(-occurrences // one_in)
    covered_counts = Counter()
    heavy_hitters = []
    for level, prefix, count in sorted(_find_frequent_ranges(items, min_count)):
        if (own_count := count - covered_counts[level, prefix]) >= min_count:
            heavy_hitters.append(
                dict(
                    zip(
                        _RANGE_COLUMNS,
                        (prefix << level, (prefix + 1 << level) - 1, count, own_count),
                    )
                )
            )
        covered_counts[level + 1, prefix >> 1] += (
            count if own_count >= min_count else count - own_count
        )
    table = pa.Table.from_pylist(
        heavy_hitters, pa.schema(dict.fromkeys(_RANGE_COLUMNS, pa.int64()))
    )
    return items.sparkSession.createDataFrame(table).withColumn(
        "own_share", F.col("own_items") / occurrences
    )


def _find_frequent_ranges(
    items: DataFrame, min_count: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(level, prefix, occurrences)`` for each range with at least ``min_count`` occurrences."""
    candidates = items
    for base_level in reversed(range(0, _LEVELS, _LEVELS_PER_SCAN)):
        frequent_ranges = (
            candidates.groupBy(F.shiftright("item", base_level).alias("prefix"))
            .count()
            .selectExpr("*", f"explode(sequence(0, {_LEVELS_PER_SCAN - 1})) AS up")
            .groupBy(
                F.expr(f"{base_level} + up AS level"),
                F.expr("shiftright(prefix, up) AS prefix"),
            )
            .agg(F.sum("count").alias("occurrences"))
            .filter(F.col("occurrences") >= min_count)
            .collect()
        )
        yield from frequent_ranges
        candidates = items.filter(
            F.shiftright("item", base_level).isin(
                [row.prefix for row in frequent_ranges if row.level == base_level]
            )
        )
