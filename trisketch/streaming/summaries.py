"""Approximate reports on an item stream using fixed-size state, for when the exact histogram is too large to store."""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.numeric import sums
from trisketch.operators.combine import full_outer_join_all, with_global_aggregates
from trisketch.operators.frequency.histogram import merge_frequencies
from trisketch.operators.frequency.sketch import (
    CountSketch,
    SketchSpec,
    build_sketch,
    estimate_second_moment,
    merge_sketches,
)
from trisketch.sources.table_store import Transaction, TableStore
from trisketch.streaming.runner import AVAILABLE_NOW, TriggerPolicy, run_stream
from trisketch.validation import require_fraction

# 2^14 HyperLogLog registers count distinct items with a standard error of 0.8%.
DISTINCT_REGISTER_BITS = 14


def stream_heavy_hitters(
    items: DataFrame,
    share: float,
    error: float,
    path: str,
    trigger: TriggerPolicy = AVAILABLE_NOW,
) -> DataFrame:
    """Return ``item, est_freq, occurrences`` for every item that makes up at least ``share`` of the stream.

    No item below ``share - error`` is reported, and frequencies are underestimated by at most ``error`` times the
    total occurrences. The state is a Misra-Gries summary of 1 / ``error`` counters, whose bounds are deterministic
    and hold regardless of how the stream is batched or partitioned (Agarwal et al., 2012).
    """
    require_fraction(share=share, error=error)
    if error >= share:
        raise ValueError(f"the error {error} must be smaller than the share {share}")
    capacity = math.ceil(1 / error)

    def apply_batch(batch_df: DataFrame, txn: Transaction) -> None:
        new_freqs = batch_df.filter(F.isnotnull("item")).selectExpr(
            "item", "1L AS freq"
        )
        counters = txn.with_saved(
            "counters", _summarize_partitions(new_freqs, capacity)
        )
        top_counters = (
            merge_frequencies(counters).orderBy(F.desc("freq")).limit(capacity + 1)
        )
        decrement = F.when(F.count("*") > capacity, F.min("freq")).otherwise(0)
        retained_counters = with_global_aggregates(
            top_counters, excess=decrement
        ).filter("freq > excess")
        stream_length = txn.with_saved("length", new_freqs.select("freq")).agg(
            *sums("freq")
        )
        txn.in_parallel(
            txn.replace,
            counters=retained_counters.selectExpr("item", "freq - excess AS freq"),
            length=stream_length,
        )

    table_store = TableStore(items.sparkSession, path, {"error": error})
    snapshot = run_stream(items.select("item"), table_store, apply_batch, trigger)
    return (
        snapshot.read("counters")
        .select(
            "item",
            F.expr("double(freq) AS est_freq"),
            snapshot.read("length").scalar().alias("occurrences"),
        )
        .filter(F.col("est_freq") >= (share - error) * F.col("occurrences"))
    )


def stream_sketched_moments(
    items: DataFrame,
    spec: SketchSpec,
    path: str,
    keys: Sequence[str] = (),
    trigger: TriggerPolicy = AVAILABLE_NOW,
) -> DataFrame:
    """Return ``keys, occurrences, distinct_est, f2_est, f2_est_norm`` using a count sketch and HyperLogLog per key."""

    def apply_batch(batch_df: DataFrame, txn: Transaction) -> None:
        sketch = build_sketch(batch_df, spec, keys)
        if txn.has_table("cells"):
            sketch = merge_sketches(
                sketch, CountSketch(txn.read("cells"), spec), keys=keys
            )
        batch_hll = batch_df.groupBy(*keys).agg(
            F.hll_sketch_agg("item", DISTINCT_REGISTER_BITS).alias("registers")
        )
        merged_hll = (
            txn.with_saved("distinct", batch_hll)
            .groupBy(*keys)
            .agg(F.hll_union_agg("registers").alias("registers"))
        )
        txn.in_parallel(
            txn.replace, cells=sketch.cells.drop("sketches"), distinct=merged_hll
        )

    table_store = TableStore(
        items.sparkSession, path, {"sketch": spec.as_settings(), "keys": keys}
    )
    snapshot = run_stream(
        items.filter(F.isnotnull("item")).select(*keys, "item"),
        table_store,
        apply_batch,
        trigger,
    )
    distinct_counts = snapshot.read("distinct").selectExpr(
        *keys, "double(hll_sketch_estimate(registers)) AS distinct_est"
    )
    moments = estimate_second_moment(
        CountSketch(snapshot.read("cells"), spec, tuple(keys))
    )
    return full_outer_join_all([moments, distinct_counts], keys).select(
        *keys, "occurrences", "distinct_est", "f2_est", "f2_est_norm"
    )


def _summarize_partitions(freqs: DataFrame, capacity: int) -> DataFrame:
    """Build a Misra-Gries summary per partition so that each task shuffles at most ``capacity`` rows."""

    def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = []
        for batch in batches:
            merged = (
                pa.Table.from_batches([*summary, batch])
                .group_by("item")
                .aggregate([("freq", "sum")])
            )
            items = merged["item"].to_numpy()
            counts = merged["freq_sum"].to_numpy()
            decrement = np.sort(counts)[-capacity - 1] if len(counts) > capacity else 0
            summary = [
                pa.record_batch(
                    [items[counts > decrement], counts[counts > decrement] - decrement],
                    schema=batch.schema,
                )
            ]
        yield from summary

    return freqs.mapInArrow(summarize, freqs.schema)
