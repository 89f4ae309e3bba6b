"""Ranking and running totals that avoid sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trisketch.functions.numeric import sums
from trisketch.operators.skew import SkewAwareLookup
from trisketch.session import get_shard_row_limit
from trisketch.validation import require_positive
from trisketch.workspace import materialize


def top_k_with_ties(freqs: DataFrame, k: int, keys: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` rows of each group by ``freq``, including all ties for last place.

    Adds ``freq_rank`` (1 plus the number of more frequent rows) and ``freq_share`` (fraction of the group's total).

    Ranks are computed over the distinct frequencies. The rows are then read again and joined to their rank,
    so even a group in which all rows tie stays distributed across tasks.
    """
    require_positive(k=k)
    ranked = _rank_within_groups(freqs, k, keys) if keys else _rank_overall(freqs, k)
    return ranked.select(*freqs.columns, "freq_rank", "freq_share")


def running_totals(
    rows: DataFrame, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace each of ``columns`` with its cumulative sum. ``order_by`` must order the rows without ties.

    Rows are range-partitioned into blocks, one per shuffle partition. Each block's cumulative sum is offset by the
    total of the preceding blocks. Range boundaries are sampled, so the blocks are materialized before being reused.
    """
    blocks = materialize(
        rows.repartitionByRange(*order_by).withColumn("_block", F.spark_partition_id())
    )
    offsets = (
        blocks.groupBy("_block")
        .agg(*sums(*columns))
        .select(
            "_block",
            *(
                (F.sum(c).over(Window.orderBy("_block")) - F.col(c)).alias(f"_{c}")
                for c in columns
            ),
        )
    )
    running_window = (
        Window.partitionBy("_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        blocks.withColumns(
            {c: F.coalesce(F.sum(c).over(running_window), F.lit(0)) for c in columns}
        )
        .join(F.broadcast(offsets), "_block")
        .withColumns({c: F.col(c) + F.col(f"_{c}") for c in columns})
        .select(*rows.columns)
    )


def _rank_overall(freqs: DataFrame, k: int) -> DataFrame:
    ranks = (
        freqs.select("freq")
        .orderBy(F.desc("freq"))
        .limit(k)
        .selectExpr(
            "posexplode(sort_array(collect_list(freq), false)) AS (place, freq)"
        )
        .groupBy("freq")
        .agg(F.expr("min(place) + 1L AS freq_rank"))
    )
    share = F.col("freq") / freqs.agg(F.sum("freq")).scalar()
    return freqs.join(F.broadcast(ranks), "freq").withColumn("freq_share", share)


def _rank_within_groups(freqs: DataFrame, k: int, keys: Sequence[str]) -> DataFrame:
    """Rank rows per group. N occurrences allow at most sqrt(2N) distinct frequencies, which bounds the window size."""
    join_keys = [*keys, "freq"]
    tie_count = F.col("count")
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("freq"))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_columns = {
        "freq_rank": F.sum(tie_count).over(rank_window) - tie_count + 1,
        "freq_share": F.col("freq")
        / F.sum(tie_count * F.col("freq")).over(full_window),
    }
    histogram = freqs.groupBy(*join_keys).count().withColumns(rank_columns)
    is_top_k = F.col("freq_rank") <= k
    # Keep hot keys in the lookup even if they are outside the top k, so that the join salts their rows.
    ranks = SkewAwareLookup(
        histogram.filter(
            is_top_k | (tie_count > get_shard_row_limit(freqs.sparkSession))
        ),
        join_keys,
        "count",
    )
    return ranks.attach(
        freqs, join_keys, "inner", **{name: name for name in rank_columns}
    ).filter(is_top_k)
