"""A bounded-size Bloom filter that removes most non-matching rows before a join shuffles them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.workspace import MaterializedResult

# This many 64-bit words take about 10 MB when broadcast. Beyond a few million keys, the false positive rate climbs.
MAX_WORDS = 250_000
_BITS_PER_KEY = 3
_KEYS_PER_WORD = 3


def bloom_filter_matches(
    rows: DataFrame, table: MaterializedResult, on: Sequence[str]
) -> DataFrame:
    """Return all rows whose key is in the table, plus false positives. The ``on`` column types must match in both."""
    return _join_bloom_filter(rows, table, on, "left_semi")


def bloom_filter_misses(
    rows: DataFrame, table: MaterializedResult, on: Sequence[str]
) -> DataFrame:
    """Return exactly the rows that ``bloom_filter_matches`` excludes. None of their keys is in the table."""
    return _join_bloom_filter(rows, table, on, "left_anti")


def _join_bloom_filter(
    rows: DataFrame, table: MaterializedResult, on: Sequence[str], how: str
) -> DataFrame:
    word_index = F.pmod(
        F.xxhash64(*on), F.lit(min(table.size // _KEYS_PER_WORD + 1, MAX_WORDS))
    )
    bloom_filter = table.rows.groupBy(word_index.alias("_word")).agg(
        F.bit_or(_bits(on)).alias("_bits")
    )
    all_bits_set = F.col("_bits").bitwiseAND(_bits(on)) == _bits(on)
    return rows.join(
        F.broadcast(bloom_filter), (word_index == F.col("_word")) & all_bits_set, how
    )


def _bits(key: Sequence[str]) -> Column:
    return F.expr(
        " | ".join(
            f"shiftleft(1L, hash({', '.join(key)}) >> {6 * i})"
            for i in range(_BITS_PER_KEY)
        )
    )
